"""Evaluate alert rules on store and rep features.

All rules and threshold sets are evaluated in a single projection over the features, so adding
rules or scenarios never adds a scan or a shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass
from string import Formatter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storepulse.functions.literals import nested_literal, quoted
from storepulse.functions.months import MONTH_NAMES
from storepulse.operators import features
from storepulse.operators.cleaning import clean_kpis, clean_results
from storepulse.operators.funnel import (
    CONVERSION_COLUMNS,
    conversion_rates,
    store_funnel,
)
from storepulse.operators.ordered import OrderedGroups
from storepulse.operators.rules import (
    ACTIVITY_RULES,
    CONVERSION_RULES,
    REP_RULES,
    STORE_RULES,
    Rule,
)
from storepulse.operators.skew import union_all
from storepulse.storage.scratch import materialize
from storepulse.thresholds import DEFAULT_THRESHOLDS, LIMITS_TYPE, Thresholds

ALERT_KEY = ("tipo", "tienda", "ejecutivo")
ALERT_COLUMNS = ("nivel", *ALERT_KEY, "titulo", "detalle", "kpi_variable", "valor")
BRIEF_COLUMNS = ("nivel", *ALERT_KEY, "kpi_variable", "valor")

# Nulls sort first, which puts store alerts before rep alerts.
DISPLAY_ORDER = ("ejecutivo", "tienda", "rule_position")


def _nan_to_null(thresholds: Thresholds) -> dict[str, float | None]:
    """Replace NaN thresholds with null so that they never satisfy a comparison."""
    return {
        name: None if math.isnan(v) else v for name, v in asdict(thresholds).items()
    }


def with_thresholds(df: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Add the thresholds as a `limits` struct column."""
    return df.withColumn(
        "limits", nested_literal(_nan_to_null(thresholds), LIMITS_TYPE)
    )


def with_scenarios(df: DataFrame, scenarios: Mapping[str, Thresholds]) -> DataFrame:
    """Explode each row into one per scenario, adding its name (`escenario`) and `limits`."""
    rows = [
        {"escenario": name, "limits": _nan_to_null(t)} for name, t in scenarios.items()
    ]
    schema = f"array<struct<escenario: string, limits: {LIMITS_TYPE}>>"
    return df.drop("limits").select("*", F.inline(nested_literal(rows, schema)))


def triggered_rule_codes(rules: Sequence[Rule]) -> Column:
    """Build an array of each rule's code if it fires on the features and `limits`, else null."""
    codes = (f"CASE WHEN {rule.fires} THEN {quoted(rule.tipo)} END" for rule in rules)
    return F.expr(f"array({', '.join(codes)})")


def _message_sql(rule: Rule, template: str) -> str:
    parts = []
    for literal_text, name, _, _ in Formatter().parse(template):
        parts.append(quoted(literal_text))
        if name:
            parts.append(f"string({rule.figures.get(name, name)})")
    return f"concat_ws('', {', '.join(parts)})"


def _figures_sql(rule: Rule) -> str:
    return " || '|' || ".join(f"string({sql})" for sql in rule.figures.values()) or "''"


def evaluate_rules(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return one row per triggered rule for each row of features and `limits`, keeping its columns.

    Messages are built after the rules are evaluated, and only if the caller selects them.
    """

    def case_by_rule(to_sql: Callable[[Rule], object]) -> str:
        cases = " ".join(
            f"WHEN {quoted(rule.tipo)} THEN {to_sql(rule)}" for rule in rules
        )
        return f"CASE tipo {cases} END"

    if "ejecutivo" not in df.columns:
        df = df.selectExpr("*", "string(NULL) AS ejecutivo")
    triggered = df.withColumn("tipo", F.explode(triggered_rule_codes(rules))).filter(
        "tipo IS NOT NULL"
    )
    title_sql = case_by_rule(lambda rule: _message_sql(rule, rule.titulo))
    return triggered.selectExpr(
        "*",
        f"{case_by_rule(lambda rule: quoted(rule.nivel))} AS nivel",
        f"{case_by_rule(lambda rule: quoted(rule.kpi_variable))} AS kpi_variable",
        f"{case_by_rule(lambda rule: f'double({rule.valor})')} AS valor",
        f"concat_ws(' / ', tienda, ejecutivo) || ': ' || {title_sql} AS titulo",
        f"{case_by_rule(lambda rule: _message_sql(rule, rule.detalle))} AS detalle",
        f"{case_by_rule(_figures_sql)} AS figures",
        f"{case_by_rule(rules.index)} AS rule_position",
    )


@dataclass(frozen=True)
class AlertFeatures:
    """Store and rep feature tables that the alert rules are evaluated on."""

    stores: DataFrame
    reps: DataFrame
    scope: Sequence[str] = ()

    @classmethod
    def of(
        cls,
        results: DataFrame,
        kpis: DataFrame,
        funnel: DataFrame,
        scope: Sequence[str] = (),
        months: Sequence[str] = MONTH_NAMES,
    ) -> AlertFeatures:
        """Build the features from cleaned results, cleaned KPI records and the funnel."""
        stores = features.store_features(results, funnel, scope, months)
        return cls(stores, features.rep_trends(kpis, scope), scope)

    @classmethod
    def of_sheets(
        cls,
        results: DataFrame,
        kpis: DataFrame,
        leads: DataFrame,
        visits: DataFrame,
        scope: Sequence[str] = (),
    ) -> AlertFeatures:
        """Build the features from the raw results, KPI, lead and visit sheets."""
        funnel = store_funnel(leads, visits, scope)
        return cls.of(
            clean_results(results, scope), clean_kpis(kpis, scope), funnel, scope
        )

    def with_rules(self) -> list[tuple[DataFrame, Sequence[Rule]]]:
        """Pair each feature table with the rules that apply to it."""
        return [(self.stores, STORE_RULES), (self.reps, REP_RULES)]

    def alerts(
        self,
        thresholds: Thresholds = DEFAULT_THRESHOLDS,
        columns: Sequence[str] = ALERT_COLUMNS,
    ) -> DataFrame:
        """Return all red and amber alerts. They are already unique and need no deduplication."""
        return union_all(
            evaluate_rules(with_thresholds(df, thresholds), rules).select(
                *self.scope, *columns
            )
            for df, rules in self.with_rules()
        )

    def alerts_by_scenario(self, scenarios: Mapping[str, Thresholds]) -> DataFrame:
        """Return the alerts for each named set of thresholds, without their messages."""
        columns = [*self.scope, "escenario", *BRIEF_COLUMNS]
        return union_all(
            evaluate_rules(with_scenarios(df, scenarios), rules).select(*columns)
            for df, rules in self.with_rules()
        )

    def feed(self, thresholds: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
        """Return the alerts and their `figures`, numbered in display order per severity level."""
        columns = (*ALERT_KEY, "figures", "titulo", "detalle")
        alerts = materialize(
            self.alerts(thresholds, ("nivel", *columns, "rule_position"))
        )
        by_level = OrderedGroups.of(alerts, [*self.scope, "nivel"], DISPLAY_ORDER)
        return (
            by_level.numbered("seq")
            .result()
            .select(*self.scope, "nivel", "seq", *columns)
        )


def activity_alerts(
    activity: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Flag stores in `features.store_activity` that stopped selling or registering leads."""
    triggered = evaluate_rules(with_thresholds(activity, thresholds), ACTIVITY_RULES)
    return triggered.select("nivel", "tipo", "tienda", "valor", "last_month")


def conversion_alerts(
    results: DataFrame, funnel: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return conversion alerts and their metrics for stores with results in the latest year."""
    active_stores = features.latest_year(results).select("tienda").distinct()
    rates = conversion_rates(funnel).join(active_stores, "tienda")
    triggered = evaluate_rules(with_thresholds(rates, thresholds), CONVERSION_RULES)
    return triggered.select("nivel", "tipo", "tienda", "valor", *CONVERSION_COLUMNS)


def rep_alerts(
    kpis: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Flag reps whose KPI fell sharply or stayed low, given cleaned KPI records."""
    triggered = evaluate_rules(
        with_thresholds(features.rep_trends(kpis), thresholds), REP_RULES
    )
    return triggered.select(
        "nivel", *ALERT_KEY, "valor", "last_fecha", "previous_kpi", "last_kpi"
    )


def deduplicate_alerts(
    alerts: DataFrame, order_by: Sequence[str], scope: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate alerts across runs, keeping the first by `order_by` per rule, store and rep."""
    window = Window.partitionBy(*scope, *ALERT_KEY).orderBy(*order_by)
    ranked = alerts.withColumn("occurrence", F.row_number().over(window))
    return ranked.filter("occurrence = 1").drop("occurrence")
