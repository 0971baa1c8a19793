"""Aggregate alert reports: store priority ranking and threshold sensitivity analysis."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.functions.literals import quoted_list
from storepulse.operators.alerts import (
    AlertFeatures,
    triggered_rule_codes,
    with_scenarios,
    with_thresholds,
)
from storepulse.operators.ordered import OrderedGroups
from storepulse.operators.rules import AMBER, RED, RULES, Rule
from storepulse.operators.skew import join_lookup, union_all
from storepulse.storage.scratch import materialize
from storepulse.thresholds import DEFAULT_THRESHOLDS, Thresholds


def build_store_scorecard(
    alert_features: AlertFeatures, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Rank all stores by red, then amber alert count, including rep alerts. Ties share a rank."""

    def with_alert_counts(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
        counts_by_level = {
            level: F.size(
                F.array_compact(
                    triggered_rule_codes([r for r in rules if r.nivel == level])
                )
            )
            for level in (RED, AMBER)
        }
        return with_thresholds(df, thresholds).withColumns(counts_by_level)

    alert_counts = union_all(
        with_alert_counts(df, rules) for df, rules in alert_features.with_rules()
    )
    stores = materialize(
        alert_counts.filter(f"ejecutivo IS NULL OR {RED} + {AMBER} > 0")
        .groupBy("tienda")
        .agg(
            F.expr(f"sum({RED}) AS {RED}"),
            F.expr(f"sum({AMBER}) AS {AMBER}"),
            F.expr("count(ejecutivo) AS reps_flagged"),
            F.expr("max(tasa_conv) AS tasa_conv"),
            F.expr("max(streak) AS streak"),
        )
    )
    # Rank depends only on the two counts, so rank the few distinct pairs instead of every store.
    scores = stores.groupBy(RED, AMBER).agg(
        F.expr("count(*) AS stores"), F.expr(f"struct(-{RED}, -{AMBER}) AS calmness")
    )
    ranked = (
        OrderedGroups.of(scores, [], ["calmness"])
        .running_sum("reached", "stores")
        .result()
    )
    priorities = ranked.selectExpr(RED, AMBER, "reached - stores + 1 AS priority")
    return join_lookup(stores, priorities, [RED, AMBER]).selectExpr(
        "tienda",
        RED,
        AMBER,
        "reps_flagged",
        f"CASE WHEN {RED} > 0 THEN 'red' WHEN {AMBER} > 0 THEN 'amber' ELSE 'green' END AS status",
        "priority",
        "tasa_conv",
        "streak",
    )


def threshold_sensitivity(
    alert_features: AlertFeatures,
    scenarios: Mapping[str, Thresholds],
    baseline: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Count alerts per scenario and rule, and those gained and lost relative to `baseline`.

    The baseline and the scenario are evaluated on the same feature row to avoid joining alerts.
    """

    def compare_to_baseline(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
        baseline_df = with_thresholds(df, baseline).withColumn(
            "before", triggered_rule_codes(rules)
        )
        comparison_df = with_scenarios(baseline_df, scenarios).withColumn(
            "after", triggered_rule_codes(rules)
        )
        return (
            comparison_df.selectExpr(
                "escenario", "tienda", "inline(arrays_zip(before, after))"
            )
            .selectExpr("*", "coalesce(before, after) AS tipo")
            .filter("tipo IS NOT NULL")
        )

    single_row_df = alert_features.stores.sparkSession.range(0, 1, 1, 1)
    all_scenario_rules = with_scenarios(single_row_df, scenarios).selectExpr(
        "escenario",
        f"explode(array({quoted_list(rule.tipo for rule in RULES)})) AS tipo",
    )
    triggered = [
        compare_to_baseline(df, rules) for df, rules in alert_features.with_rules()
    ]
    return (
        union_all([*triggered, all_scenario_rules])
        .groupBy("escenario", "tipo")
        .agg(
            F.expr("count(after) AS alert_count"),
            F.expr("count(DISTINCT IF(after IS NULL, NULL, tienda)) AS store_count"),
            F.expr("count_if(after IS NOT NULL AND before IS NULL) AS gained"),
            F.expr("count_if(after IS NULL AND before IS NOT NULL) AS lost"),
        )
    )
