"""Plans that profile one market variable for a single chart. Each reads only its own columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storepulse.operators.market import MEAN_HECTARES, variable_profile
from storepulse.sources.tables import Tables


def market_perfil_cliente(spark: SparkSession, folder: str) -> DataFrame:
    """Count leads by customer type."""
    return variable_profile(Tables(spark, folder).leads, "perfil_cliente")


def market_interes_dron(spark: SparkSession, folder: str) -> DataFrame:
    """Return the eight drone models most requested by leads."""
    return variable_profile(Tables(spark, folder).leads, "interes_dron")


def market_tipo_pago(spark: SparkSession, folder: str) -> DataFrame:
    """Count leads by payment preference."""
    return variable_profile(Tables(spark, folder).leads, "tipo_pago")


def market_procedencia_cliente(spark: SparkSession, folder: str) -> DataFrame:
    """Count leads by acquisition channel."""
    return variable_profile(Tables(spark, folder).leads, "procedencia_cliente")


def market_cultivos(spark: SparkSession, folder: str) -> DataFrame:
    """Return the eight most common answers about crops."""
    return variable_profile(Tables(spark, folder).leads, "cultivos")


def market_hectareas_promedio(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean farm size of each store's leads, in whole hectares."""
    return variable_profile(Tables(spark, folder).leads, MEAN_HECTARES)


def market_roi_meses(spark: SparkSession, folder: str) -> DataFrame:
    """Return the eight most common payback period estimates."""
    return variable_profile(Tables(spark, folder).visits, "roi_meses")


def market_intencion_compra(spark: SparkSession, folder: str) -> DataFrame:
    """Count field visits by purchase intent."""
    return variable_profile(Tables(spark, folder).visits, "intencion_compra")


def market_limitantes_compra(spark: SparkSession, folder: str) -> DataFrame:
    """Return the eight most common answers about purchase barriers."""
    return variable_profile(Tables(spark, folder).visits, "limitantes_compra")


def market_uso_dron(spark: SparkSession, folder: str) -> DataFrame:
    """Count closed sales by intended use."""
    return variable_profile(Tables(spark, folder).deals, "uso_dron")


def market_segmento_venta(spark: SparkSession, folder: str) -> DataFrame:
    """Count closed sales by segment."""
    return variable_profile(Tables(spark, folder).deals, "segmento_venta")


def market_financiamiento(spark: SparkSession, folder: str) -> DataFrame:
    """Count closed sales by financing type."""
    return variable_profile(Tables(spark, folder).deals, "financiamiento")
