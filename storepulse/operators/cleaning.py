"""Convert raw sheets to typed tables, using only projections and filters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.functions import cells
from storepulse.sources.sheets import KPIS, LEADS, RESULTS, Sheet

RESULT_MEASURES = ("ventas", "meta", "crm", "reus", "tiempo_venta")
KPI_MEASURES = tuple(field.name for field in KPIS.fields if field.numeric)
LEAD_STATE = ("tienda", "aprobacion", "estado")
LEAD_ANSWERS = (
    "perfil_cliente",
    "interes_dron",
    "tipo_pago",
    "procedencia_cliente",
    "cultivos",
)

# The length of "2026-03". Periods are never parsed; a shorter string can't hold a year and month.
MIN_PERIOD_LENGTH = 7


def has_valid_year() -> Column:
    """Return whether a raw results row has a valid year. Never null."""
    return cells.year("anio").isNotNull()


def has_valid_period() -> Column:
    """Return whether a raw KPI row has a period of at least the minimum length. Never null."""
    return cells.is_present("fecha") & F.expr(f"length(fecha) >= {MIN_PERIOD_LENGTH}")


def texts(*columns: str) -> list[Column]:
    """Return the columns as text, keeping their names and replacing missing cells with null."""
    return [cells.text(name).alias(name) for name in columns]


def labels(*columns: str) -> list[Column]:
    """Return the columns as text, keeping their names and replacing missing cells with `0`."""
    return [cells.text_or_default(name).alias(name) for name in columns]


def _parse_measures(
    raw: DataFrame, columns: Sequence[str], keep_unbound: bool
) -> list[Column]:
    def parse_measure(name: str) -> Column:
        value = cells.number_or_zero(name)
        return F.when(F.isnotnull(name), value) if keep_unbound else value

    return [parse_measure(name).alias(name) for name in columns if name in raw.columns]


def clean_results(
    raw: DataFrame, keep: Sequence[str] = (), *, keep_unbound: bool = False
) -> DataFrame:
    """Cast monthly store results, fill nulls and drop rows without a valid year.

    Missing stores and months and non-numeric measures default to `0`. Optional measures absent
    from `raw` are omitted, except `efectividad`, which defaults to 0.

    Args:
        raw: The results sheet.
        keep: Passthrough columns, placed before the cleaned ones.
        keep_unbound: Preserve null measures. In uploaded records, null means that the column is
            absent from the file, as opposed to the cell being empty.
    """
    RESULTS.check(raw)
    effectiveness = (
        cells.percent("efectividad") if "efectividad" in raw.columns else F.lit(0.0)
    )
    return raw.filter(has_valid_year()).select(
        *keep,
        *labels("tienda"),
        cells.year("anio").alias("anio"),
        *labels("mes"),
        *_parse_measures(raw, RESULT_MEASURES, keep_unbound),
        effectiveness.alias("efectividad"),
    )


def clean_kpis(
    raw: DataFrame, keep: Sequence[str] = (), *, keep_unbound: bool = False
) -> DataFrame:
    """Cast KPI records, fill nulls and drop rows without a valid period.

    The KPI is not clamped to a range, and non-numeric values such as `85%` become 0. See
    `clean_results` for the arguments.
    """
    KPIS.check(raw)
    return raw.filter(has_valid_period()).select(
        *keep,
        *labels("tienda", "ejecutivo"),
        F.expr("CAST(fecha AS STRING) AS fecha"),
        *_parse_measures(raw, KPI_MEASURES, keep_unbound),
    )


def filter_named_reps(kpis: DataFrame) -> DataFrame:
    """Keep the cleaned KPI records that have a rep name."""
    return kpis.filter(f"ejecutivo != '{cells.MISSING_TEXT_DEFAULT}'")


def type_columns(raw: DataFrame, sheet: Sheet) -> DataFrame:
    """Cast a sheet's numeric columns to double, and set missing or unparseable cells to null."""
    parsers = {
        field.name: cells.number if field.numeric else cells.text
        for field in sheet.fields
        if field.type == "string" and field.name in raw.columns
    }
    return raw.withColumns({name: parse(name) for name, parse in parsers.items()})


def typed_leads(raw: DataFrame) -> DataFrame:
    """Prepare leads for analysis: normalize nulls, cast the farm size and add the creation month.

    An unparseable size, such as `8 ha`, is kept as text in `bad_hectareas`.
    """
    hectares = cells.number("hectareas")
    return LEADS.conform(raw).select(
        "lead_id",
        *texts(*LEAD_STATE, *LEAD_ANSWERS),
        hectares.alias("hectareas"),
        F.when(hectares.isNull(), cells.text("hectareas")).alias("bad_hectareas"),
        creation_month().alias("created_month"),
    )


def creation_month() -> Column:
    """Truncate a lead's creation date to the first day of the month."""
    return F.expr("trunc(CAST(creado AS DATE), 'month')")
