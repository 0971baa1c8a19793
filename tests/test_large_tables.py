"""Tests that keyed tables load with a single shuffle and copy unchanged rows without sorting."""

import re
from datetime import datetime

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from storepulse.jobs.upserts import LeadTable, LiveFunnel
from storepulse.operators.lead_edits import exported_versions, latest_versions
from storepulse.session import with_settings
from storepulse.storage import keyed_table
from tests.support.compare import assert_same_rows, to_tuples
from tests.support.made_up import make_df

OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
STATE = {"tienda": "Sur", "aprobacion": "AUTORIZADO", "estado": "CRM"}
LEAD_IDS = range(0, 20_000_000, 10_000)


def make_leads_df(spark, ids):
    return make_df(spark, "crm_leads", [{"lead_id": n, **STATE} for n in ids])


@pytest.fixture
def written(tables, monkeypatch):
    """Capture the DataFrame that each commit writes to the leads table."""
    original_commit, captured_dfs = tables.commit, []

    def spy_commit(writes):
        captured_dfs.append(writes["leads"].rows)
        return original_commit(writes)

    monkeypatch.setattr(tables, "commit", spy_commit)
    return captured_dfs


def test_initial_load_uses_single_shuffle(spark, tables, written, capsys):
    LeadTable(tables).load(make_leads_df(spark, [*LEAD_IDS, *LEAD_IDS[::7]]))
    written[0].explain()
    assert len(re.findall("Exchange", capsys.readouterr().out)) == 1
    assert_same_rows(
        to_tuples(LeadTable(tables).read()),
        [(n, *STATE.values(), None) for n in LEAD_IDS],
    )


def test_partition_size_stays_bounded_as_load_grows(spark, tables, monkeypatch):
    monkeypatch.setattr(keyed_table, "LOAD_TASK_BYTES", 16_000)
    table = keyed_table.KeyedTable(tables, "leads", ["lead_id"], initial_buckets=2)
    for ids in (LEAD_IDS[:400], LEAD_IDS):
        df = table.load_or_merge(
            exported_versions(make_leads_df(spark, ids)), latest_versions
        ).rows
        assert (
            max(
                size
                for _, size in to_tuples(df.groupBy(F.spark_partition_id()).count())
            )
            < 150
        )


def test_hot_key_is_deduplicated_before_shuffle(spark, tables, hot_keys):
    row_counts = []

    def spy_latest_versions(versions_df, scope=()):
        row_counts.extend([versions_df.count()] if scope else [])
        return latest_versions(versions_df, scope)

    versions_df = exported_versions(make_leads_df(spark, [1, 2, 2, *[3] * 500]))
    tables.commit(
        {
            "leads": LeadTable(tables).versions.load_or_merge(
                versions_df, spy_latest_versions
            )
        }
    )
    assert row_counts == [4]
    assert sorted(to_tuples(LeadTable(tables).read().select("lead_id"))) == [
        (1,),
        (2,),
        (3,),
    ]


@pytest.mark.parametrize("kind", [LeadTable, LiveFunnel])
def test_unchanged_leads_are_copied_without_sorting(
    spark, tables, written, monkeypatch, kind
):
    monkeypatch.setattr(keyed_table, "MAX_SORTED_COPY_BYTES", 0)
    kind(tables).load(make_leads_df(spark, LEAD_IDS))
    edited_ids = LEAD_IDS[::20]
    won_state = {
        **STATE,
        "estado": "Ventas",
        "editado": datetime(2026, 11, 9),
        "borrado": False,
    }
    edits_df = make_df(
        spark,
        "lead_edits",
        [{"edit_id": n, "lead_id": n, **won_state} for n in edited_ids],
    )
    expected = [(n, "Ventas" if n in edited_ids else "CRM") for n in LEAD_IDS]
    for _ in range(2):
        kind(tables).apply(edits_df)
        assert int(written[-1].sparkSession.conf.get(OPEN_FILES_SETTING)) > 32
        assert_same_rows(
            to_tuples(kind(tables).read().select("lead_id", "estado")), expected
        )
    assert spark.conf.get(OPEN_FILES_SETTING) == "0"


def test_with_settings_inherits_session_config(spark, hot_keys):
    df = with_settings(spark.range(3), {OPEN_FILES_SETTING: "2"})
    assert spark.conf.getAll.items() <= df.sparkSession.conf.getAll.items()
    assert to_tuples(df) == [(0,), (1,), (2,)]


def test_with_settings_does_not_modify_cluster_config(spark):
    session = spark.newSession()
    reject_core_confs_key = "spark.sql.legacy.setCommandRejectsSparkCoreConfs"
    # Simulate a session built with extraJavaOptions, where Spark adds its own options to the cluster's.
    session.conf.set(reject_core_confs_key, "false")
    session.conf.set("spark.executor.extraJavaOptions", "-Xss4m")
    session.conf.unset(reject_core_confs_key)
    df = with_settings(session.range(3), {OPEN_FILES_SETTING: "2"})
    assert (df.count(), df.sparkSession.conf.get(OPEN_FILES_SETTING)) == (3, "2")
    with pytest.raises(AnalysisException, match="spark.executor.memory"):
        with_settings(session.range(3), {"spark.executor.memory": "3g"})
