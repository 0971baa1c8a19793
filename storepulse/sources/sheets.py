"""Schemas of the five sheets that the store network exports every week."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame


class ExportError(ValueError):
    """Raised when an export is missing, lacks a required column or cannot be read."""


@dataclass(frozen=True)
class Field:
    """A column definition in a sheet's schema.

    Attributes:
        name: Column name used in every DataFrame.
        header: Standard header in the CSV export.
        required: Whether the sheet fails validation without this column.
        numeric: Whether the values represent numbers, although they are ingested as strings.
        extra: Whether the column is unused by the weekly dashboard.
        type: Data type in the Parquet table.
    """

    name: str
    header: str
    required: bool = False
    numeric: bool = False
    extra: bool = False
    type: str = "string"


@dataclass(frozen=True)
class Sheet:
    """A sheet's table name, export file name and columns."""

    table: str
    file_name: str
    fields: tuple[Field, ...]

    @property
    def schema(self) -> str:
        """The Parquet table's schema, as DDL."""
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    @property
    def required(self) -> tuple[str, ...]:
        """The names of the required columns."""
        return tuple(field.name for field in self.fields if field.required)

    @property
    def dashboard_columns(self) -> tuple[str, ...]:
        """The columns that the weekly dashboard reads."""
        return tuple(field.name for field in self.fields if not field.extra)

    def check(self, df: DataFrame) -> DataFrame:
        """Return `df` unchanged, or raise an `ExportError` listing its missing required columns."""
        require_columns(self.table, df.columns, self.required)
        return df

    def conform(self, df: DataFrame) -> DataFrame:
        """Select and cast to this sheet's schema, filling missing optional columns with nulls."""
        if self.check(df).dtypes == [(field.name, field.type) for field in self.fields]:
            return df
        return df.selectExpr(
            *(
                f"CAST({f.name if f.name in df.columns else 'NULL'} AS {f.type}) AS {f.name}"
                for f in self.fields
            )
        )


def require_columns(
    source: str, columns: Iterable[str], required: Iterable[str]
) -> None:
    """Raise an `ExportError` listing any required columns missing from `source`."""
    if missing := sorted(set(required) - set(columns)):
        raise ExportError(f"{source} lacks required columns: {', '.join(missing)}")


def _id_field(name: str, header: str) -> Field:
    return Field(name, header, extra=True, type="bigint")


def _timestamp_field(name: str, header: str) -> Field:
    return Field(name, header, extra=True, type="timestamp_ntz")


# File names and headers must match the source exports exactly.
RESULTS = Sheet(
    "store_results",
    "Resultados.csv",
    (
        Field("tienda", "Tienda", required=True),
        Field("anio", "Año", required=True, numeric=True),
        Field("mes", "Mes", required=True),
        Field("ventas", "Ventas", required=True, numeric=True),
        Field("meta", "Meta-Ventas", numeric=True),
        Field("crm", "CRM", required=True, numeric=True),
        Field("reus", "Reus", numeric=True),
        Field("tiempo_venta", "Prom. Tiempo Venta", numeric=True),
        Field("efectividad", "Efectividad"),
        Field("notas", "Notas", extra=True),
        _timestamp_field("registrado", "Registrado"),
    ),
)
KPIS = Sheet(
    "rep_kpis",
    "KPI_Equipo_comercial.csv",
    (
        Field("tienda", "Tienda", required=True),
        Field("ejecutivo", "Ejecutivo comercial", required=True),
        Field("fecha", "Fecha", required=True),
        Field("academy", "Academy", numeric=True),
        Field("demos", "Demostraciones x Ejecutivo", numeric=True),
        Field("meta_demos", "Meta Demostraciones X ejecutivo", numeric=True),
        Field("reus", "Reunión con cliente X Ejecutivo", numeric=True),
        Field("meta_reus", "Meta de reuniones", numeric=True),
        Field("clientes_nuevos", "Clientes nuevos X Ejecutivo", numeric=True),
        Field("meta_clientes", "Meta de clientes nuevos", numeric=True),
        Field("ventas", "Ventas por Ejecutivo", numeric=True),
        Field("meta_ventas", "Meta de Ventas por Ejecutivo", numeric=True),
        Field("kpi", "KPI", required=True, numeric=True),
        Field("kpi2", "KPI 2", numeric=True),
        _timestamp_field("registrado", "Registrado"),
    ),
)
LEADS = Sheet(
    "crm_leads",
    "CRM.csv",
    (
        _id_field("lead_id", "Nº de prospecto"),
        Field("tienda", "Tienda", required=True),
        Field("aprobacion", "Aprobación", required=True),
        Field("estado", "Estado", required=True),
        Field("perfil_cliente", "Perfil de cliente"),
        Field("interes_dron", "¿En que dron está interesado?"),
        Field("tipo_pago", "Tipo de pago"),
        Field("procedencia_cliente", "Procedencia del cliente"),
        Field("cultivos", "Datos de cultivo"),
        Field("hectareas", "Hectareas", numeric=True),
        Field("telefono", "Teléfono", extra=True),
        Field("correo", "Correo", extra=True),
        Field("notas", "Notas", extra=True),
        _timestamp_field("creado", "Creado"),
    ),
)
VISITS = Sheet(
    "field_visits",
    "Visitas_y_demostraciones.csv",
    (
        _id_field("visit_id", "Nº de visita"),
        _id_field("lead_id", "Nº de prospecto"),
        Field("tienda", "Tienda", required=True),
        Field("ventas_potenciales", "Ventas Potenciales", required=True, numeric=True),
        Field(
            "roi_meses",
            "Cuántos meses se estima a recuperar la inversión",
            numeric=True,
        ),
        Field("intencion_compra", "¿Está interesado en comprar un dron agrícola?"),
        Field("limitantes_compra", "Limitantes de compras del dron"),
        _timestamp_field("visitado", "Visitado"),
    ),
)
DEALS = Sheet(
    "closed_deals",
    "Ventas.csv",
    (
        _id_field("deal_id", "Nº de venta"),
        _id_field("lead_id", "Nº de prospecto"),
        Field("tienda", "Tienda", extra=True),
        Field("uso_dron", "Uso"),
        Field("segmento_venta", "Segmento"),
        Field("financiamiento", "Financiamiento"),
        _timestamp_field("cerrado", "Cerrado"),
    ),
)

SHEETS = (RESULTS, KPIS, LEADS, VISITS, DEALS)


class Export(NamedTuple):
    """The raw DataFrames of the five sheets, in `SHEETS` order."""

    results: DataFrame
    kpis: DataFrame
    leads: DataFrame
    visits: DataFrame
    deals: DataFrame

    def by_sheet(self) -> list[tuple[Sheet, DataFrame]]:
        """Pair each sheet with its DataFrame."""
        return list(zip(SHEETS, self))
