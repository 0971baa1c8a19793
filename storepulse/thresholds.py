"""Thresholds that trigger alerts."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import asdict, dataclass, fields


@dataclass(frozen=True)
class Thresholds:
    """Alert thresholds, named as on the dashboard, with the store network's defaults."""

    # A rep's KPI, from 0 to 1: below the first is red, below the second amber.
    kpi_rojo: float = 0.40
    kpi_amarillo: float = 0.70
    # Consecutive reports without a sale.
    meses_sin_venta_critico: int = 2
    meses_sin_venta_atencion: int = 1
    # Sales per hundred open leads; values between the two thresholds count as low.
    conv_rojo: float = 5.0
    conv_amarillo: float = 13.0
    # Drop in a rep's KPI between consecutive records, in percentage points.
    caida_kpi_critica: float = 40.0
    caida_kpi_atencion: float = 20.0
    # Minimum open leads for a store's zero conversion rate to be meaningful.
    crm_minimo: int = 5
    # Potential sales identified on field visits.
    vp_alto: float = 12.0
    vp_medio: float = 6.0
    # Minimum demos for a store's close rate to be evaluated, and expected sales per hundred demos.
    # The dashboard has no fields for these two, so they are not published.
    demos_minimo: int = 10
    cierre_demo_minimo: float = 10.0

    def published(self) -> dict[str, float]:
        """Return the eleven thresholds that are published with every set of alerts."""
        thresholds = asdict(self)
        return {name: thresholds[name] for name in PUBLISHED_LIMITS}


def _struct_type(names: Collection[str]) -> str:
    sql_types = {"int": "bigint", "float": "double"}
    struct_fields = [
        f"{f.name}: {sql_types[f.type]}" for f in fields(Thresholds) if f.name in names
    ]
    return f"struct<{', '.join(struct_fields)}>"


DEFAULT_THRESHOLDS = Thresholds()

LIMITS = tuple(asdict(DEFAULT_THRESHOLDS))
LIMITS_TYPE = _struct_type(LIMITS)

PUBLISHED_LIMITS = tuple(
    n for n in LIMITS if n not in ("demos_minimo", "cierre_demo_minimo")
)
PUBLISHED_TYPE = _struct_type(PUBLISHED_LIMITS)
