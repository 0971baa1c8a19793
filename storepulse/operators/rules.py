"""Declarative definitions of the ten alert rules.

Conditions are SQL predicates over one feature row and a `limits` struct of thresholds. A condition
that evaluates to null is treated as false. Rule order determines alert order on the dashboard.
The dashboard identifies each alert by its code and `kpi_variable` name.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from storepulse.functions.figures import (
    format_one_decimal,
    format_truncated,
    format_rounded,
)
from storepulse.operators.features import MEAN_KPI_PERCENT

RED, AMBER = "rojas", "ambar"


@dataclass(frozen=True)
class Rule:
    """An alert rule definition.

    Attributes:
        tipo: Rule code.
        nivel: Severity, `RED` or `AMBER`.
        kpi_variable: Name of the monitored metric.
        fires: SQL predicate that triggers the alert.
        valor: SQL expression for the metric value reported with the alert.
        figures: SQL expressions that format the supporting metrics, keyed by placeholder name.
        titulo: Title template, shown after the store and rep. Placeholders in braces refer to a
            key of `figures`, a feature or a threshold.
        detalle: Description template, with the same placeholder syntax.
    """

    tipo: str
    nivel: str
    kpi_variable: str
    fires: str
    valor: str
    figures: Mapping[str, str]
    titulo: str
    detalle: str


_CRITICAL_NO_SALES_STREAK = "streak >= limits.meses_sin_venta_critico"
# Spark orders NaN above every number. A metric that overflowed to NaN must not trigger a rule.
_KPI_DROP = "nanvl(caida, NULL)"
_CRITICAL_KPI_DROP = f"{_KPI_DROP} >= limits.caida_kpi_critica"
# In UNREALIZED_POTENTIAL, stores missing from the funnel default to zero potential and conversion.
_POTENTIAL = "nanvl(coalesce(vp, 0D), NULL)"
_CONVERSION = "coalesce(tasa_conv, 0D)"

_DROP_FIGURES = {
    "before": format_rounded("previous_kpi * 100"),
    "after": format_rounded("last_kpi * 100"),
    "drop": format_rounded("caida"),
}

ZERO_CONVERSION = Rule(
    tipo="A1",
    nivel=RED,
    kpi_variable="tasa_conv_crm_venta",
    fires="tasa_conv = 0 AND crm >= limits.crm_minimo AND demo > 0",
    valor="0",
    figures={"leads": "crm", "demos": "demo"},
    titulo="ningún cierre a la vista",
    detalle="Tiene {leads} prospectos abiertos y {demos} en demostración, pero su tasa es cero.",
)
NO_SALES_CRITICAL = Rule(
    tipo="A2",
    nivel=RED,
    kpi_variable="ventas_mensuales_consecutivas_cero",
    fires=_CRITICAL_NO_SALES_STREAK,
    valor="streak",
    figures={"reports": "streak"},
    titulo="ha dejado de vender",
    detalle="Informes mensuales seguidos en cero: {reports}.",
)
NO_SALES_WARNING = Rule(
    tipo="B4",
    nivel=AMBER,
    kpi_variable="ventas_mensuales_consecutivas_cero",
    fires=f"({_CRITICAL_NO_SALES_STREAK}) IS NOT TRUE AND streak >= limits.meses_sin_venta_atencion",
    valor="streak",
    figures={"reports": "streak"},
    titulo="pausa en las ventas",
    detalle="Informes mensuales seguidos en cero: {reports}."
    " Pasa a rojo con {limits.meses_sin_venta_critico}.",
)
NO_LEADS = Rule(
    tipo="A4",
    nivel=RED,
    kpi_variable="crm_mensual",
    fires="last_crm = 0",
    valor="0",
    figures={},
    titulo="no capta prospectos",
    detalle="Su informe más reciente no trae ningún prospecto nuevo.",
)
UNREALIZED_POTENTIAL = Rule(
    tipo="B1",
    nivel=AMBER,
    kpi_variable="ventas_potenciales_campo",
    fires=f"{_POTENTIAL} >= limits.vp_alto AND {_CONVERSION} < limits.conv_amarillo",
    valor=_POTENTIAL,
    figures={
        "units": format_truncated(_POTENTIAL),
        "rate": format_one_decimal(_CONVERSION),
    },
    titulo="demanda de campo por atender",
    detalle="Las visitas estiman {units} unidades, y la tienda cierra el {rate}%.",
)
LOW_CONVERSION = Rule(
    tipo="B3",
    nivel=AMBER,
    kpi_variable="tasa_conv_crm_venta",
    fires="tasa_conv >= limits.conv_rojo AND tasa_conv < limits.conv_amarillo",
    valor="tasa_conv",
    figures={"rate": format_one_decimal("tasa_conv")},
    titulo="cierra pocos prospectos",
    detalle="Cierra el {rate}%, cuando se espera al menos el {limits.conv_amarillo}%.",
)
DEMOS_NOT_CLOSING = Rule(
    tipo="B5",
    nivel=AMBER,
    kpi_variable="tasa_demo_venta",
    fires="demo >= limits.demos_minimo AND tasa_demo_venta < limits.cierre_demo_minimo",
    valor="tasa_demo_venta",
    figures={"demos": "demo", "rate": format_one_decimal("tasa_demo_venta")},
    titulo="muestra mucho y vende poco",
    detalle="Hay {demos} prospectos en demostración; las ventas equivalen al {rate}%.",
)
KPI_DROP_CRITICAL = Rule(
    tipo="A5",
    nivel=RED,
    kpi_variable="caida_kpi_mensual_pp",
    fires=_CRITICAL_KPI_DROP,
    valor="caida",
    figures=_DROP_FIGURES,
    titulo="su KPI se desplomó",
    detalle="Marcaba {before}% y ahora marca {after}%: {drop} puntos menos.",
)
KPI_DROP_WARNING = Rule(
    tipo="B2",
    nivel=AMBER,
    kpi_variable="caida_kpi_mensual_pp",
    fires=f"({_CRITICAL_KPI_DROP}) IS NOT TRUE AND {_KPI_DROP} >= limits.caida_kpi_atencion",
    valor="caida",
    figures=_DROP_FIGURES,
    titulo="su KPI retrocede",
    detalle="Marcaba {before}% y ahora marca {after}%: {drop} puntos menos.",
)
LOW_KPI = Rule(
    tipo="A3",
    nivel=RED,
    kpi_variable="kpi_ejecutivo_consecutivo_bajo",
    fires="last_kpi < limits.kpi_rojo AND previous_kpi < limits.kpi_rojo",
    valor="mean_pct",
    figures={"mean": format_rounded(MEAN_KPI_PERCENT)},
    titulo="su KPI sigue en rojo",
    detalle="Sus dos registros más recientes promedian {mean}%.",
)

STORE_RULES = (
    ZERO_CONVERSION,
    NO_SALES_CRITICAL,
    NO_SALES_WARNING,
    NO_LEADS,
    UNREALIZED_POTENTIAL,
    LOW_CONVERSION,
    DEMOS_NOT_CLOSING,
)
REP_RULES = (KPI_DROP_CRITICAL, KPI_DROP_WARNING, LOW_KPI)
RULES = STORE_RULES + REP_RULES

# Store rules by input: activity rules need only monthly results, conversion rules only the funnel.
ACTIVITY_RULES = (NO_SALES_CRITICAL, NO_SALES_WARNING, NO_LEADS)
CONVERSION_RULES = tuple(rule for rule in STORE_RULES if rule not in ACTIVITY_RULES)
