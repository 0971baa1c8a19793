"""Verify that jobs avoid redundant input scans, regardless of the input data."""

import re
import uuid
from datetime import datetime

import pytest

from storepulse.jobs import consolidation
from storepulse.jobs.refresh import compute_control_totals, weekly_refresh
from storepulse.jobs.zones import build_export
from storepulse.sources.csv_folder import (
    CsvSheet,
    open_export_folder,
    read_export_folder,
)
from storepulse.sources.csv_splits import SplitFiles
from storepulse.sources.settings import HeaderMap
from storepulse.sources.sheets import DEALS, LEADS, SHEETS, VISITS, ExportError
from storepulse.sources.uploads import (
    FILE_KEY,
    FOLDER_KEY,
    UPLOAD_SCHEMA,
    Uploads,
    current,
)
from storepulse.storage.scratch import materialize, stage
from storepulse.streaming import zones
from storepulse.streaming.runtime import read_parquet_stream
from storepulse.streaming.zones import start_zone_refresh
from tests.support import example
from tests.support.compare import assert_same_rows, to_tuples
from tests.support.made_up import WEEKS

MONDAY = datetime(2026, 11, 9)


def folder(first_id, zone="Costa", week=WEEKS[0], files=example.FILES, time=MONDAY):
    return [
        (
            first_id + i,
            zone,
            week,
            name,
            time,
            None if content is None else content.encode(),
        )
        for i, (name, content) in enumerate(files.items())
    ]


def make_uploads(spark, files, **options):
    df = spark.createDataFrame(files, UPLOAD_SCHEMA).coalesce(1)
    return Uploads(df, HeaderMap.standard(), **options)


def with_read_counter(uploads):
    """Return the uploads with their existing catalog, and an accumulator of later file reads."""
    read_count = uploads.files.sparkSession.sparkContext.accumulator(0)

    def count_reads(batches):
        for batch in batches:
            read_count.add(len(batch))
            yield batch

    files_df = uploads.files.mapInArrow(count_reads, UPLOAD_SCHEMA)
    return Uploads(files_df, uploads.header_map, uploads.catalog), read_count


def count_jobs(spark, action):
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return len(sc.statusTracker().getJobIdsForGroup(job_group))


@pytest.fixture
def odd_files():
    """Build synthetic uploads: duplicates, IDs shared across sheets, nulls and header-only files."""
    headers_only = {
        name: content.splitlines()[0] for name, content in example.FILES.items()
    }
    unreadable = {LEADS.file_name: None, "fotos.zip": "", None: ""}
    return [
        *folder(0),
        *folder(0),
        *((10, *file[1:]) for file in folder(10, "Selva", WEEKS[1])),
        *folder(20, "Sierra", files=headers_only),
        *folder(30, "Isla", files=example.FILES | unreadable),
        *folder(40, None),
        *folder(50, "Valle", time=None),
    ]


def test_all_sheets_are_read_in_one_scan(spark):
    uploads, read_count = with_read_counter(make_uploads(spark, folder(0)))
    export = build_export(uploads, uploads.usable_folders())
    assert [df.count() for df in export] == [14, 20, 218, 7, 3]
    assert read_count.value == len(SHEETS)


def test_combined_read_matches_per_sheet_reads(spark, odd_files):
    uploads = make_uploads(spark, odd_files)
    selection = uploads.select(uploads.usable_folders())
    for sheet, actual_df in build_export(uploads, uploads.usable_folders()).by_sheet():
        expected_df = selection.records(sheet).select(
            *FOLDER_KEY, *sheet.dashboard_columns
        )
        assert actual_df.dtypes == expected_df.dtypes
        assert_same_rows(to_tuples(actual_df), to_tuples(expected_df))


def test_unknown_files_are_listed_without_validation_results(spark, odd_files):
    uploads = make_uploads(spark, odd_files)
    latest_df = current(uploads.files.select(*FILE_KEY, "file_id", "subido"))
    expected_df = latest_df.join(uploads.catalog, latest_df.columns, "left")
    actual_df = make_uploads(spark, odd_files, lists_strays=True).catalog
    assert actual_df.dtypes == expected_df.dtypes
    assert sorted(map(repr, actual_df.collect())) == sorted(
        map(repr, expected_df.collect())
    )


def test_batch_is_read_once_for_validation_and_once_for_storage(spark, tmp_path):
    inbox = str(tmp_path / "inbox")
    make_uploads(spark, folder(0)).files.write.parquet(inbox)
    stream_df = read_parquet_stream(spark, inbox, UPLOAD_SCHEMA)
    query = start_zone_refresh(stream_df, HeaderMap.standard(), str(tmp_path / "zones"))
    query.awaitTermination()
    assert sum(batch.numInputRows for batch in query.recentProgress) == 2 * len(SHEETS)


@pytest.mark.parametrize("weeks", [[], [None], [WEEKS[0], WEEKS[0], None, WEEKS[1]]])
def test_collecting_batch_weeks_triggers_no_extra_job(spark, weeks):
    rows, result = list(enumerate(weeks)), []

    def make_batch():
        return spark.createDataFrame(rows * 2, "file_id bigint, semana date").distinct()

    num_jobs = count_jobs(
        spark, lambda: result.extend(zones._materialize_and_collect_weeks(make_batch()))
    )
    assert num_jobs == count_jobs(spark, lambda: materialize(make_batch()))
    batch_df, collected_weeks = result
    assert_same_rows(to_tuples(batch_df), rows)
    assert sorted(collected_weeks) == sorted(set(weeks) - {None})


@pytest.mark.parametrize("count", [0, 200])
def test_partitioned_staging_preserves_rows_for_any_partition_count(spark, count):
    df = spark.range(count, numPartitions=1).selectExpr(
        "id", "nullif(id % 50, 0) AS part"
    )
    staged_df = stage(df, "parts", by=["part"])
    assert_same_rows(to_tuples(staged_df.select("id", "part")), to_tuples(df))


def test_consolidation_parses_once_and_prunes_partitions_by_week(
    spark, tables, monkeypatch, capsys
):
    uploads, read_count = with_read_counter(
        make_uploads(spark, [*folder(0), *folder(10, week=WEEKS[1])])
    )
    original_export = consolidation._export
    writes = []

    def spy_export(*args):
        writes.append(original_export(*args))
        return writes[-1]

    monkeypatch.setattr(consolidation, "_export", spy_export)
    consolidation.consolidate(uploads, tables)
    # The second pass comes from the skipped-folders report, which scans the file names.
    assert read_count.value == 2 * 2 * len(SHEETS)
    assert len(writes) == 2 * len(SHEETS)
    for write in writes:
        write.rows.select("*").explain("formatted")
        assert re.search(
            r"PartitionFilters: .*\(semana#\d+ = ", capsys.readouterr().out
        )


def test_consolidation_counts_records_in_edge_case_files(spark, tables, odd_files):
    uploads = make_uploads(spark, odd_files)
    stats_df = consolidation.consolidate(uploads, tables)
    selection = uploads.select(uploads.usable_folders())
    expected = [
        (week, sheet.file_name, count)
        for sheet in SHEETS
        for week, count in selection.records(sheet).groupBy("semana").count().collect()
    ]
    actual_df = stats_df.select("semana", "archivo", "record_count").distinct()
    assert_same_rows(to_tuples(actual_df), expected)


def test_consolidation_validates_all_weeks_in_one_scan(
    spark, tables, odd_files, monkeypatch
):
    original_scan = SplitFiles.scan
    paths_per_scan = []

    def spy_scan(session, *paths):
        paths_per_scan.append(len(paths))
        return original_scan(session, *paths)

    monkeypatch.setattr(SplitFiles, "scan", spy_scan)
    stats_df = consolidation.consolidate(make_uploads(spark, odd_files), tables)
    assert paths_per_scan == [2 * len(SHEETS)]
    leads_df = stats_df.filter(stats_df.archivo == LEADS.file_name).select(
        "semana", "record_count"
    )
    assert set(to_tuples(leads_df)) == {(WEEKS[0], 3 * 218), (WEEKS[1], 218)}


def test_consolidation_without_usable_folders_returns_empty_stats(spark, tables):
    assert consolidation.consolidate(
        make_uploads(spark, folder(0)[1:]), tables
    ).isEmpty()
    assert to_tuples(tables.read(consolidation.SKIPPED_TABLE).select("status")) == [
        ("no_file",)
    ]


def test_validation_job_count_is_same_for_one_and_five_exports(spark, tmp_path):
    exports = example.write_exports(tmp_path / "exports")
    baseline = count_jobs(
        spark, lambda: CsvSheet.open(spark, str(exports / LEADS.file_name), LEADS)
    )
    assert count_jobs(spark, lambda: open_export_folder(spark, exports)) == baseline > 0


def test_combined_validation_keeps_rows_and_errors_separate_per_export(spark, tmp_path):
    exports = example.write_exports(tmp_path / "exports")
    # Synthetic data: two exports with the same header, duplicates, and empty, short and long records.
    header = "Tienda,Ventas Potenciales,Uso\n"
    (exports / VISITS.file_name).write_bytes(
        f"{header}León,1\nLeón,1\n\n,\nx\n".encode()
    )
    (exports / DEALS.file_name).write_bytes(f'{header},,"a\nb"\ny\n'.encode())
    export = read_export_folder(spark, exports)
    visits_df = export.visits.select("tienda", "ventas_potenciales")
    assert_same_rows(
        to_tuples(visits_df), [("León", "1"), ("León", "1"), ("", ""), ("x", None)]
    )
    assert_same_rows(to_tuples(export.deals), [("", "a\nb"), ("y", None)])

    shared_file_export = read_export_folder(
        spark, exports, {DEALS.table: VISITS.file_name}
    )
    assert shared_file_export.visits.count() == shared_file_export.deals.count() == 4

    (exports / VISITS.file_name).write_bytes(b"")
    with pytest.raises(ExportError, match=f"{VISITS.file_name} is empty"):
        open_export_folder(spark, exports)


def test_run_summary_scans_each_section_once_without_rescanning_input(
    spark, tmp_path, capsys
):
    exports = example.write_exports(tmp_path / "exports")
    # Synthetic data: no known columns, duplicates, a blank line and a multiline field.
    (exports / DEALS.file_name).write_text('Otra cosa,Y\nx\nx\n\n,\n"a\nb"\n')
    (exports / VISITS.file_name).write_text("Tienda,Ventas Potenciales\n")
    summary_df = weekly_refresh(spark, exports, tmp_path / "dashboard")
    summary_df.explain()
    assert re.findall(r"FileScan (\w+)", capsys.readouterr().out) == ["json"] * 5
    inputs_df = summary_df.filter("side = 'input'").select("dataset", "row_count")
    assert_same_rows(
        to_tuples(inputs_df), list(zip((s.table for s in SHEETS), (14, 20, 218, 0, 4)))
    )


def test_control_totals_handle_null_scopes_levels_and_values(spark):
    rows = [("Costa", "rojas", 2.0)] * 2 + [(None, "ambar", None), ("Selva", None, 5.0)]
    alerts_df = spark.createDataFrame(rows, "zona string, nivel string, valor double")
    empty_df = alerts_df.limit(0).selectExpr(
        "*", "0D AS ventas", "0D AS kpi", "0D AS ventas_potenciales"
    )

    def read_section(section):
        return alerts_df if section == "alertas" else empty_df

    expected = [("Costa", "rojas", 2, 4.0), (None, "ambar", 1, 0.0)]
    assert_same_rows(
        to_tuples(compute_control_totals(read_section, ["zona"])), expected
    )
    zero_totals = [
        (name, 0, 0.0) for name in ("resultados", "kpi_ejecutivos", "funnel", "mercado")
    ]
    assert_same_rows(
        to_tuples(compute_control_totals(read_section)),
        [row[1:] for row in expected] + zero_totals,
    )
