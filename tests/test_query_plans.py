"""Check the physical plan properties that the dashboard's performance at scale depends on."""

import re

import pytest
from pyspark.sql import functions as F

from storepulse.operators import documents, features, funnel, market
from storepulse.operators.alerts import BRIEF_COLUMNS, AlertFeatures
from storepulse.operators.cleaning import clean_kpis, clean_results
from storepulse.operators.dashboard import Dashboard
from storepulse.operators.ordered import OrderedGroups
from storepulse.reports import reps
from storepulse.sources.sheets import LEADS, Export
from storepulse.sources.tables import Tables


@pytest.fixture
def sample(spark, small_folder):
    """Yield the sample tables with automatic broadcast joins disabled."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    yield Tables(spark, small_folder)
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.unset("spark.sql.maxMetadataStringLength")


@pytest.fixture
def plan_of(capsys):
    def get_validated_plan(df):
        df.explain()
        plan = capsys.readouterr().out
        assert not re.search("Cartesian|NestedLoop|Python|Broadcast", plan)
        return plan

    return get_validated_plan


def test_cleaning_needs_no_shuffle(sample, plan_of):
    assert "Exchange" not in plan_of(clean_results(sample.results))
    assert "Exchange" not in plan_of(clean_kpis(sample.kpis))


def test_funnel_prunes_columns_and_shuffles_only_partial_aggregates(sample, plan_of):
    plan = plan_of(funnel.store_funnel(sample.leads, sample.visits))
    assert "EqualNullSafe(aprobacion,AUTORIZADO)" in plan
    assert re.findall(r"ReadSchema: struct<(.*)>", plan) == [
        "tienda:string,aprobacion:string,estado:string",
        "tienda:string,ventas_potenciales:string",
    ]
    assert (
        plan.count("Exchange")
        == len(re.findall(r"Exchange.*\n.*partial_sum", plan))
        == 2
    )


def test_extra_scenarios_add_no_scans_or_shuffles(sample, plan_of):
    alert_features = AlertFeatures.of_sheets(*sample.export[:4])
    base_plan = plan_of(alert_features.alerts(columns=BRIEF_COLUMNS))
    scenarios_plan = plan_of(alert_features.alerts_by_scenario(sample.scenarios))
    assert [base_plan.count(node) for node in ("FileScan", "Exchange")] == [
        scenarios_plan.count(node) for node in ("FileScan", "Exchange")
    ]
    assert (
        "concat_ws" not in base_plan and "from_json" not in base_plan + scenarios_plan
    )


def test_top_n_limit_is_applied_before_shuffle(sample, plan_of):
    kpis_df = clean_kpis(sample.kpis)
    crops_df = market.variable_profile(sample.leads, "cultivos")
    for df in (features.rep_trends(kpis_df), reps.build_leaderboard(kpis_df), crops_df):
        assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan_of(df))


def test_upload_content_is_shuffled_once_without_broadcast(sample, hot_keys, plan_of):
    plan = plan_of(sample.uploads.select().records(LEADS))
    assert "EqualTo(archivo,CRM.csv)" in plan
    assert plan[: plan.index("FileScan")].count("Exchange") == 1


def test_only_selected_uploads_are_decoded_and_shuffled(sample, capsys):
    sample.uploads.select().records(LEADS).explain()
    plan = capsys.readouterr().out
    assert "EqualTo(archivo,CRM.csv)" in plan
    above_scan = plan[: plan.index("FileScan")]
    assert above_scan.count("Exchange") == 1
    assert re.search(
        "Exchange.*Generate.*BroadcastHashJoin.*LeftSemi", above_scan, re.DOTALL
    )


def test_sliced_groups_add_one_window_per_column(spark, hot_keys, capsys):
    df = spark.range(99).selectExpr("id % 2 AS key", "id AS c0")
    groups = OrderedGroups.of(df, ["key"], ["c0"])
    for num_added in range(1, 5):
        groups = groups.running_sum(f"c{num_added}", f"c{num_added - 1}")
        groups.result().explain()
        plan = capsys.readouterr().out
        assert plan.count("Window [") == plan.count("BroadcastExchange") == num_added
        assert plan.count(" Exchange") == 1


def test_document_text_is_shuffled_once(sample, capsys):
    export = Export(
        *(df.withColumn("zona", F.expr("left(tienda, 1)")) for df in sample.export)
    )
    zones_df = export.results.select("zona")
    documents.build_snapshots(
        Dashboard.of(export, scope=["zona"]), zones_df, F.current_date()
    ).explain()
    plan = capsys.readouterr().out
    assert plan[: plan.index("Union")].count("Exchange") == 1
