"""Tests that commits are atomic and merge results are independent of batching."""

import json
import random
from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest

from storepulse.jobs.alert_log import AlertLog
from storepulse.jobs.funnel_history import HISTORY_TABLE, SKIPPED_TABLE, FunnelHistory
from storepulse.jobs.upserts import LeadTable, LiveFunnel, MonthlyResults
from storepulse.operators.cleaning import LEAD_STATE, clean_results
from storepulse.sources.tables import Tables
from storepulse.sources.uploads import Uploads
from storepulse.storage import keyed_table
from storepulse.storage.paths import Folder
from storepulse.storage.scratch import get_checkpoint_dir
from storepulse.storage.table_set import (
    TableSet,
    TableWrite,
    json_write,
    partitioned_write,
)
from tests.support import by_hand
from tests.support.compare import assert_same_rows, read_table, records, to_tuples
from tests.support.made_up import WEEKS, make_df

MONDAY = date(2026, 11, 2)
NEXT_MONDAY = date(2026, 11, 9)


def reopen_tables(tables):
    return TableSet(tables.spark, tables.root)


def make_weekly_df(spark, *rows):
    return spark.createDataFrame(list(rows), "semana date, value string")


def shuffled_batches(rows):
    """Shuffle the rows into three batches, followed by a replay of the first."""
    rows = random.Random(0).sample(rows, len(rows))
    return [rows[start::3] for start in (0, 1, 2, 0)]


def test_failed_commit_leaves_all_tables_unchanged(spark, tables):
    tables.commit({"a": TableWrite(spark.range(1)), "b": TableWrite(spark.range(1))})
    failing_df = spark.range(1).selectExpr("IF(id = 0, raise_error('lost'), id) AS id")
    with pytest.raises(Exception, match="lost"):
        tables.commit({"a": TableWrite(spark.range(5)), "b": TableWrite(failing_df)})
    assert (
        to_tuples(reopen_tables(tables).read("a"))
        == to_tuples(tables.read("b"))
        == [(0,)]
    )


def test_conflicting_commit_is_rejected(spark, tables):
    stale_writer = reopen_tables(tables)
    tables.commit({"a": TableWrite(spark.range(1))})
    with pytest.raises(FileExistsError):
        stale_writer.commit({"a": TableWrite(spark.range(2))})


def test_overwrites_only_specified_partitions(spark, tables):
    initial_df = make_weekly_df(spark, (MONDAY, "a"), (NEXT_MONDAY, "b"), (None, "c"))
    tables.commit({"t": partitioned_write(initial_df, "semana")})
    tables.commit(
        {
            "t": partitioned_write(
                make_weekly_df(spark, (None, "d")), "semana", [None, MONDAY]
            )
        }
    )
    assert_same_rows(
        to_tuples(reopen_tables(tables).read("t")), [(NEXT_MONDAY, "b"), (None, "d")]
    )
    assert to_tuples(tables.read("t", [NEXT_MONDAY])) == [(NEXT_MONDAY, "b")]
    assert tables.read("t", [MONDAY]).dtypes == initial_df.dtypes
    with pytest.raises(ValueError, match="outside the replaced partitions"):
        tables.commit({"t": partitioned_write(initial_df, "semana", [MONDAY])})


def test_replaced_files_are_listed_as_unused_but_not_deleted(spark, tables):
    tables.commit({"a": TableWrite(spark.range(1)), "b": TableWrite(spark.range(1))})
    old_folders = tables.folders("a") + tables.folders("b")
    tables.commit({"a": TableWrite(spark.range(2))}, drop_others=True)
    assert "b" not in reopen_tables(tables)
    assert tables.unused_folders() == old_folders
    assert all(Path(folder).is_dir() for folder in old_folders)


def read_published_ids(tables, name):
    files = Path(tables.root, name).rglob("*.json")
    lines = (line for file in files for line in file.read_text().split())
    return sorted(json.loads(line)["id"] for line in lines)


def test_fixed_path_holds_latest_output_and_preserves_unmanaged_files(spark, tmp_path):
    tables = TableSet(spark, tmp_path / "salida [1]")
    tables.commit({"a": json_write(spark.range(3)), "b": json_write(spark.range(1))})
    unmanaged_files = [
        Path(tables.root, "index.html"),
        Path(tables.root, "a", "part-of-the-notes.txt"),
    ]
    for file in unmanaged_files:
        file.write_text("ours")
    for ids in ([5, 6], [], [7]):
        write = json_write(spark.createDataFrame([(n,) for n in ids], "id long"))
        reopen_tables(tables).commit({"a": write}, drop_others=True)
        assert (
            read_published_ids(tables, "a") == ids
            and read_published_ids(tables, "b") == []
        )
    assert [file.read_text() for file in unmanaged_files] == ["ours", "ours"]


@pytest.mark.parametrize("is_put_back", [False, True])
def test_next_commit_completes_interrupted_swap(
    spark, tables, monkeypatch, is_put_back
):
    tables.commit({"a": json_write(spark.range(1))})
    original_rename = Folder.rename

    def failing_rename(folder, source, target):
        if (target if is_put_back else source) == "a":
            raise OSError("stopped")
        original_rename(folder, source, target)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Folder, "rename", failing_rename)
        tables.commit({"a": json_write(spark.range(1, 3))})
    assert sorted(to_tuples(reopen_tables(tables).read("a"))) == [(1,), (2,)]
    assert read_published_ids(reopen_tables(tables).commit({}), "a") == [1, 2]


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_local_session_uses_temp_checkpoint_dir_only_when_unconfigured():
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    configured = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert get_checkpoint_dir(configured) == "hdfs:///shared"
    assert (
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
        == checkpoint_dirs[-1]
    )
    assert Path(checkpoint_dirs[-1]).is_dir()


def test_monthly_results_keep_the_latest_entry(spark, odd_folder, tables):
    for batch in shuffled_batches(read_table(odd_folder, "store_results")):
        MonthlyResults(reopen_tables(tables)).merge(
            make_df(spark, "store_results", batch)
        )

    entries = records(clean_results(Tables(spark, odd_folder).results, ["registrado"]))
    entries.sort(
        key=lambda row: (row["registrado"] or datetime.min, list(row.values())[4:])
    )
    latest_by_key = {(row["tienda"], row["anio"], row["mes"]): row for row in entries}
    assert_same_rows(
        MonthlyResults(reopen_tables(tables)).read(), latest_by_key.values()
    )


def reference_current_leads(folder):
    def get_state(row):
        return tuple(by_hand.text(row[name]) for name in LEAD_STATE)

    exported = read_table(folder, "crm_leads")
    exported.sort(
        key=lambda row: (
            row["creado"] or datetime.min,
            [v or "" for v in get_state(row)],
        )
    )
    leads = {row["lead_id"]: (*get_state(row), None) for row in exported}
    edits = read_table(folder, "lead_edits")
    for edit in sorted(edits, key=lambda edit: (edit["editado"], edit["edit_id"])):
        leads[edit["lead_id"]] = (
            None if edit["borrado"] else (*get_state(edit), edit["edit_id"])
        )
    return [(lead_id, *lead) for lead_id, lead in leads.items() if lead]


@pytest.mark.parametrize("max_broadcast_keys", [keyed_table.MAX_BROADCAST_KEYS, 0])
@pytest.mark.parametrize("kind", [LeadTable, LiveFunnel])
def test_applies_out_of_order_edits(
    spark, odd_folder, tables, monkeypatch, kind, max_broadcast_keys
):
    monkeypatch.setattr(keyed_table, "MAX_BROADCAST_KEYS", max_broadcast_keys)
    kind(tables).load(Tables(spark, odd_folder).leads)
    for batch in [*shuffled_batches(read_table(odd_folder, "lead_edits")), []]:
        kind(reopen_tables(tables)).apply(make_df(spark, "lead_edits", batch))

    lead_table = kind(reopen_tables(tables))
    expected = reference_current_leads(odd_folder)
    assert_same_rows(to_tuples(lead_table.read()), expected)
    if kind is LiveFunnel:
        by_store = {}
        for _, store, approval, stage, _ in expected:
            if store and stage and approval == "AUTORIZADO":
                by_store.setdefault(store, []).append(stage)
        funnel_stages = ("CRM", "Demostracion", "Ventas")
        counts = [
            (store, len(stages), *map(stages.count, funnel_stages))
            for store, stages in by_store.items()
        ]
        assert_same_rows(to_tuples(lead_table.counts()), counts)


def test_edit_rewrites_only_affected_lead_bucket(spark, tables):
    lead_table = LeadTable(tables)
    lead_table.load(
        make_df(spark, "crm_leads", [{"lead_id": n * 10**6} for n in range(50)])
    )
    before = set(tables.folders("leads"))
    deletion = {
        "edit_id": 1,
        "lead_id": 0,
        "editado": datetime(2026, 11, 9),
        "borrado": True,
    }
    lead_table.apply(make_df(spark, "lead_edits", [deletion]))
    assert len(before - set(tables.folders("leads"))) == 1
    assert lead_table.read().count() == 49


def test_edit_rewrites_only_affected_funnel_count_bucket(spark, tables):
    approved = {"aprobacion": "AUTORIZADO", "estado": "CRM"}
    leads = [{"lead_id": n, "tienda": f"T{n}", **approved} for n in range(50)]
    LiveFunnel(tables).load(make_df(spark, "crm_leads", leads))
    before = set(tables.folders("funnel_counts"))
    deletion = {
        "edit_id": 1,
        "lead_id": 0,
        "editado": datetime(2026, 11, 9),
        "borrado": True,
    }
    LiveFunnel(tables).apply(make_df(spark, "lead_edits", [deletion]))
    assert len(before - set(tables.folders("funnel_counts"))) == 1


def test_bucket_count_scales_with_table_size(spark, tables):
    table = keyed_table.KeyedTable(tables, "t", ["id"], initial_buckets=1)
    bucket_counts = []
    spark.conf.set(keyed_table.BUCKET_BYTES_SETTING, "40000")
    try:
        for start, end in [(0, 2_000), (2_000, 40_000), (5, 6), (7, 8)]:
            before = set(tables.folders("t")) if bucket_counts else set()
            batch_df = spark.range(start, end).selectExpr("id", "xxhash64(id) AS value")
            tables.commit({"t": table.upsert(batch_df)})
            bucket_counts.append(table.bucket_count)
    finally:
        spark.conf.unset(keyed_table.BUCKET_BYTES_SETTING)
    assert bucket_counts == [2, 2, 16, 16]
    assert len(before - set(tables.folders("t"))) == 1
    assert sorted(to_tuples(table.read().select("id"))) == [(n,) for n in range(40_000)]


def test_repeated_upserts_do_not_accumulate_small_files(spark, tables):
    def open_table():
        return keyed_table.KeyedTable(tables, "counter", ["id"], initial_buckets=1)

    tables.commit(
        {"counter": open_table().upsert(spark.range(0, 400).selectExpr("id", "0 AS n"))}
    )
    for n in range(1, 18):
        update_df = spark.range(n, n + 1, 1, 1).selectExpr("id", f"{n} AS n")
        tables.commit({"counter": open_table().upsert(update_df)})
    assert len(open_table().read().inputFiles()) <= 2
    assert_same_rows(
        to_tuples(open_table().read()), [(n, n * (n < 18)) for n in range(400)]
    )

    with pytest.raises(TypeError, match="id"):
        open_table().upsert(update_df.selectExpr("int(id) AS id", "n"))


def test_alert_log_merge_is_idempotent_and_order_independent(spark, tables):
    def merge_week(week, *values):
        alerts = [
            ("Costa", WEEKS[week], "rojas", "A2", "Sur", None, value)
            for value in values
        ]
        schema = "zona string, semana date, nivel string, tipo string, tienda string"
        AlertLog(reopen_tables(tables)).merge(
            spark.createDataFrame(alerts, f"{schema}, ejecutivo string, valor double"),
            spark.createDataFrame([("Costa", WEEKS[week])], "zona string, semana date"),
        )
        return to_tuples(AlertLog(reopen_tables(tables)).read())

    entry = ("Costa", "rojas", "A2", "Sur", None, 2.0, WEEKS[0], WEEKS[2], 2)
    merge_week(2, 4.0)
    assert merge_week(0, 2.0) == merge_week(2, 4.0) == [(*entry, True)]
    assert merge_week(3) == [(*entry, False)]


def test_backfill_resumes_from_last_commit(
    spark, odd_folder, tables, tmp_path, monkeypatch
):
    uploads = Tables(spark, odd_folder).uploads
    original_rename = Folder.rename

    def fail_on_second_commit(folder, source, target):
        if target.endswith("2.json"):
            raise OSError("stopped")
        original_rename(folder, source, target)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Folder, "rename", fail_on_second_commit)
        FunnelHistory(tables).backfill(uploads, weeks_per_commit=1)

    history = FunnelHistory(reopen_tables(tables))
    first_week_folders = history.tables.folders(HISTORY_TABLE)
    assert {row["semana"] for row in records(history.read())} == {WEEKS[0]}
    assert history.backfill(uploads) == WEEKS[1:]
    assert history.backfill(uploads) == []
    assert history.tables.folders(HISTORY_TABLE, WEEKS[:1]) == first_week_folders
    assert ("Costa", WEEKS[1], "CRM.csv", "broken") in to_tuples(
        history.tables.read(SKIPPED_TABLE).select("zona", "semana", "archivo", "status")
    )

    uninterrupted = FunnelHistory(TableSet(spark, tmp_path / "unbroken"))
    uninterrupted.backfill(uploads)
    assert_same_rows(history.read(), uninterrupted.read())

    late_df = uploads.files.filter(f"semana = '{WEEKS[2]}' AND archivo = 'Ventas.csv'")
    combined_df = uploads.files.unionByName(
        late_df.withColumn("file_id", late_df.file_id + 10_000)
    )
    assert list(history.pending(Uploads(combined_df, uploads.header_map))) == [WEEKS[2]]
