"""Tests for each streaming job's output after new input, with a restart between runs."""

import random
import uuid
from datetime import date, datetime, timedelta
from functools import partial
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from storepulse import cli
from storepulse.jobs.ingest import quarantine_table_name
from storepulse.sources.settings import HeaderMap
from storepulse.sources.sheets import VISITS
from storepulse.storage import growing_table
from storepulse.storage.keyed_table import BUCKET_BYTES_SETTING, BUCKETS_SETTING
from storepulse.storage.paths import Folder
from storepulse.storage.table_set import TableSet
from storepulse.streaming import alerts, attribution, ingest, leads, zones
from storepulse.streaming.runtime import read_parquet_stream
from storepulse.thresholds import Thresholds
from tests.support import example
from tests.support.compare import assert_same_rows, to_tuples
from tests.support.made_up import SCHEMAS, WEEKS, make_arrow_table

MONDAY = datetime(2026, 11, 2)


class StreamingJobHarness:
    """Writes rows to a job's input directories and runs it until all input is processed."""

    def __init__(self, spark, base_dir, start, *tables):
        self.spark = spark
        self.start = start
        self.output = str(base_dir / "output")
        self.inboxes = {table: base_dir / table for table in tables}
        for inbox in self.inboxes.values():
            inbox.mkdir()

    def deliver(self, **rows):
        for table, batch in rows.items():
            pq.write_table(
                make_arrow_table(table, batch), self.inboxes[table] / uuid.uuid4().hex
            )

    def run(self, **rows):
        self.deliver(**rows)
        streams = (
            read_parquet_stream(self.spark, str(p), SCHEMAS[t], 1)
            for t, p in self.inboxes.items()
        )
        self.start(*streams, output=self.output).awaitTermination()
        return TableSet(self.spark, self.output)


def make_lead(store="Sur", stage="CRM", approval="AUTORIZADO", **extra_fields):
    return {"tienda": store, "estado": stage, "aprobacion": approval, **extra_fields}


def test_funnel_defers_visits_until_store_has_approved_lead(spark, tmp_path):
    job = StreamingJobHarness(
        spark, tmp_path, leads.start_funnel, "crm_leads", "field_visits"
    )
    visits = [
        {"tienda": store, "ventas_potenciales": "2.5"}
        for store in ("Sur", "Isla", None)
    ]
    assert to_tuples(leads.funnel_table(job.run(field_visits=visits)).read()) == []

    job.deliver(crm_leads=[make_lead()] * 16)
    tables = job.run(
        crm_leads=[make_lead(stage="Ventas"), make_lead("Isla", approval="PENDIENTE")]
    )
    assert to_tuples(leads.funnel_table(tables).read()) == [
        ("Sur", 16, 0, 1, 2.5, 6.2, 0.0)
    ]


def test_weekly_leads_deduplicate_and_update_past_weeks(spark, tmp_path):
    job = StreamingJobHarness(spark, tmp_path, leads.start_weekly_leads, "crm_leads")
    sunday = MONDAY - timedelta(microseconds=1)
    next_year = MONDAY + timedelta(weeks=52)
    pending = make_lead(approval="PENDIENTE", lead_id=1, creado=MONDAY)
    job.run(
        crm_leads=[
            pending,
            pending,
            make_lead(lead_id=2, creado=next_year),
            make_lead(lead_id=3),
        ]
    )
    late_batch = [
        pending,
        make_lead(lead_id=1, creado=MONDAY),
        make_lead(lead_id=1, creado=sunday),
    ]
    counts_df = leads.weekly_leads_table(job.run(crm_leads=late_batch)).read()
    weeks = [date(2026, 10, 26), MONDAY.date(), next_year.date()]
    assert_same_rows(to_tuples(counts_df), [("Sur", week, 1, 1) for week in weeks])


def test_answer_enters_top_eight_with_cumulative_count(spark, tmp_path):
    job = StreamingJobHarness(spark, tmp_path, leads.start_market_profile, "crm_leads")
    before = job.run(
        crm_leads=[make_lead(cultivos=c, hectareas="14") for c in "aabbccddeeffgghhz"]
    )
    assert leads.market_profile_table(before).read().filter("clave = 'z'").isEmpty()

    after = job.run(
        crm_leads=[make_lead(cultivos="z", hectareas=size) for size in ("23", "8 ha")]
    )
    expected = [
        ("cultivos", c, 2.0 + (c == "z"), n) for n, c in enumerate("zabcdefg", start=1)
    ]
    expected.append(("hectareas_promedio", "Sur", 14.0, None))
    assert_same_rows(to_tuples(leads.market_profile_table(after).read()), expected)


def test_new_lead_rewrites_only_affected_market_profile_partition(spark, tmp_path):
    job = StreamingJobHarness(spark, tmp_path, leads.start_market_profile, "crm_leads")
    first_batch = [
        make_lead(f"T{n}", hectareas="5", tipo_pago="Contado") for n in range(50)
    ]
    before, after = (
        job.run(crm_leads=rows)
        for rows in (first_batch, [make_lead("T7", hectareas="9")])
    )
    folders = [set(tables.folders(leads.MARKET_PROFILE)) for tables in (before, after)]
    assert len(folders[0] - folders[1]) == 1
    rows = [
        set(to_tuples(leads.market_profile_table(tables).read()))
        for tables in (before, after)
    ]
    assert rows[0] ^ rows[1] == {
        ("hectareas_promedio", "T7", mean, None) for mean in (5, 7)
    }


def make_kpi(period, score):
    return {"tienda": "Sur", "ejecutivo": "Ana", "fecha": period, "kpi": score}


def test_late_and_duplicate_records_raise_and_retract_rep_alerts(spark, tmp_path):
    job = StreamingJobHarness(spark, tmp_path, alerts.start_rep_alerts, "rep_kpis")

    def run_batch(*rows):
        return to_tuples(
            alerts.read_active_alerts(job.run(rep_kpis=list(rows))).select(
                "tipo", "valor"
            )
        )

    assert run_batch(make_kpi("2026-05", "0.5"), make_kpi("2026-6", "0")) == []
    assert run_batch(make_kpi("2026-02", "1"), make_kpi("2026-01", "0")) == [
        ("A5", 50.0)
    ]
    assert run_batch(make_kpi("2026-03", "0.75")) == [("B2", 25.0)]
    assert run_batch(make_kpi("2026-05", "0.5")) == []


def test_new_thresholds_apply_to_reps_absent_from_batch(spark, tmp_path):
    job = StreamingJobHarness(spark, tmp_path, alerts.start_rep_alerts, "rep_kpis")
    other_rep_kpis = [make_kpi("2026-05", "1") | {"ejecutivo": "Beto"}]
    job.run(rep_kpis=[make_kpi("2026-04", "1"), make_kpi("2026-05", "0.75")])
    assert (
        alerts.read_active_alerts(job.run(rep_kpis=other_rep_kpis)).first().tipo == "B2"
    )

    job.start = partial(job.start, thresholds=Thresholds(caida_kpi_critica=25))
    active_alerts_df = alerts.read_active_alerts(job.run(rep_kpis=other_rep_kpis))
    assert to_tuples(active_alerts_df) == [("rojas", "A5", "Sur", "Ana", 25.0)]


def test_year_rollover_retracts_all_store_alerts(spark, tmp_path):
    job = StreamingJobHarness(
        spark, tmp_path, alerts.start_activity_alerts, "store_results"
    )

    def run_batch(*rows):
        batch = [
            dict(zip(("tienda", "anio", "mes", "ventas", "crm"), row.split()))
            for row in rows
        ]
        return sorted(
            to_tuples(
                alerts.read_active_alerts(job.run(store_results=batch)).drop("nivel")
            )
        )

    assert run_batch("Sur 2025 Marzo 0 0", "Sur 2025 Enero 0 5") == [
        ("A2", "Sur", 2),
        ("A4", "Sur", 0),
    ]
    assert run_batch("Sur 2025 Febrero -1 5", "Sur 2025 Marzo 0 1") == [
        ("A2", "Sur", 2)
    ]
    assert run_batch("Este 2026 Enero 0 3") == [("B4", "Este", 1)]
    assert run_batch("Sur 2025 Abril 0 0") == [("B4", "Este", 1)]


def test_deals_match_visits_within_sixty_day_lookback(spark, tmp_path):
    job = StreamingJobHarness(
        spark,
        tmp_path,
        attribution.start_visit_deal_matches,
        "field_visits",
        "closed_deals",
    )
    epsilon = timedelta(microseconds=1)
    window = timedelta(days=60)
    visit_times = [
        MONDAY,
        MONDAY - window,
        MONDAY + epsilon,
        MONDAY - window - epsilon,
        None,
    ]
    visits = [
        {"visit_id": n, "lead_id": 7, "visitado": time}
        for n, time in enumerate(visit_times)
    ]
    visits.append({"visit_id": 9, "visitado": MONDAY})
    deals = [
        {"deal_id": 1, "lead_id": lead_id, "cerrado": MONDAY}
        for lead_id in (7, 7, None)
    ]
    job.run(field_visits=visits[:1], closed_deals=deals)
    tables = job.run(
        field_visits=visits, closed_deals=[*deals, deals[0] | {"deal_id": 2}]
    )
    expected = [
        (deal, visit, 7, visit_times[visit], MONDAY)
        for deal in (1, 2)
        for visit in (0, 1)
    ]
    assert_same_rows(to_tuples(attribution.read_matches(tables)), expected)


def test_matches_skewed_leads_across_compactions(
    spark, tmp_path, hot_keys, monkeypatch
):
    monkeypatch.setattr(growing_table, "MAX_FOLDERS_PER_PARTITION", 2)
    rng = random.Random(0)

    def make_events(*lead_ids):
        return [
            (n, lead_id, MONDAY + timedelta(rng.randrange(300)))
            for n, lead_id in enumerate(lead_ids)
        ]

    visits = make_events(*[1, 2] * 40, 3, 3, 4, 4)
    deals = make_events(*[1, 3] * 40, 2, 2, 4, 4)
    job = StreamingJobHarness(
        spark,
        tmp_path,
        attribution.start_visit_deal_matches,
        "field_visits",
        "closed_deals",
    )
    for n in (0, 1, 0, 2):
        tables = job.run(
            field_visits=[
                dict(zip(("visit_id", "lead_id", "visitado"), v)) for v in visits[n::3]
            ],
            closed_deals=[
                dict(zip(("deal_id", "lead_id", "cerrado"), d)) for d in deals[n::3]
            ],
        )
    expected = [
        (deal_id, visit_id, visit_lead_id, visited_at, closed_at)
        for visit_id, visit_lead_id, visited_at in visits
        for deal_id, deal_lead_id, closed_at in deals
        if visit_lead_id == deal_lead_id and 0 <= (closed_at - visited_at).days <= 60
    ]
    assert_same_rows(to_tuples(attribution.read_matches(tables)), expected)


def test_latest_upload_supersedes_previous_even_if_quarantined(spark, tmp_path):
    def start_query(files_df, output):
        return ingest.start_ingest(files_df, HeaderMap.standard(), VISITS, output)

    job = StreamingJobHarness(spark, tmp_path, start_query, "export_files")

    def make_upload(file_id, hour, record, zone="Costa"):
        content = f"Tienda,Ventas Potenciales\n{record}\n".encode()
        upload_key = {
            "zona": zone,
            "semana": MONDAY.date(),
            "archivo": VISITS.file_name,
        }
        return dict(
            upload_key,
            file_id=file_id,
            subido=MONDAY.replace(hour=hour),
            contenido=content,
        )

    def run_batch(*files):
        tables = job.run(export_files=list(files))
        ingested_df = tables.read(VISITS.table).select("file_id", "ventas_potenciales")
        quarantine_df = tables.read(quarantine_table_name(VISITS)).select(
            "file_id", "status"
        )
        return sorted(to_tuples(ingested_df)), to_tuples(quarantine_df)

    assert run_batch(
        make_upload(1, 9, "Sur,1"), make_upload(2, 9, "Este,2", "Selva")
    ) == ([(1, 1), (2, 2)], [])
    assert run_batch(
        make_upload(3, 8, "Sur,3"), make_upload(2, 9, "Este,2", "Selva")
    ) == ([(1, 1), (2, 2)], [])
    assert run_batch(make_upload(4, 10, 'Sur,"4')) == ([(2, 2)], [(4, "broken")])
    assert run_batch(make_upload(5, 10, "Sur,5")) == ([(2, 2), (5, 5)], [])


def test_upload_rewrites_only_affected_week_and_bucket(spark, tmp_path, hot_keys):
    def start_query(files_df, output):
        return ingest.start_ingest(files_df, HeaderMap.standard(), VISITS, output)

    five_visits = b"Tienda,Ventas Potenciales" + b"\nSur" * 5
    common_fields = {"archivo": VISITS.file_name, "contenido": five_visits}
    files = [
        dict(
            common_fields,
            file_id=n,
            zona=f"Z{n % 12}",
            semana=WEEKS[n // 12 % 2],
            subido=MONDAY,
        )
        for n in range(25)
    ]
    job = StreamingJobHarness(spark, tmp_path, start_query, "export_files")
    before, after = (job.run(export_files=batch) for batch in (files[:24], files[24:]))
    assert (
        len(set(before.folders(VISITS.table)) - set(after.folders(VISITS.table))) == 1
    )
    ingested_df = ingest.read_ingested_records(after, VISITS).select("file_id")
    assert_same_rows(to_tuples(ingested_df), [(n,) for n in range(1, 25)] * 5)


@pytest.fixture
def one_small_bucket(spark):
    spark.conf.set(BUCKETS_SETTING, "1")
    spark.conf.set(BUCKET_BYTES_SETTING, "1500")
    yield
    spark.conf.unset(BUCKET_BYTES_SETTING)
    spark.conf.unset(BUCKETS_SETTING)


def test_oversized_week_triggers_rebucketing(spark, tmp_path, one_small_bucket):
    def start_query(files_df, output):
        return ingest.start_ingest(files_df, HeaderMap.standard(), VISITS, output)

    def make_upload(n, record=b"Sur,1"):
        upload_key = {
            "zona": f"Z{n % 6}",
            "semana": WEEKS[n // 6 % 2],
            "archivo": VISITS.file_name,
        }
        content = b"Tienda,Ventas Potenciales\n" + record
        return dict(upload_key, file_id=n, subido=MONDAY, contenido=content)

    job = StreamingJobHarness(spark, tmp_path, start_query, "export_files")
    before = job.run(
        export_files=[*map(make_upload, range(11)), make_upload(11, b'Sur,"')]
    )
    after = job.run(export_files=[make_upload(12)])
    assert (
        after.notes(VISITS.table)["buckets"]
        > before.notes(VISITS.table)["buckets"]
        == 1
    )
    assert len(after.folders(VISITS.table)) > len(before.folders(VISITS.table)) == 2
    assert sorted(to_tuples(after.read(VISITS.table).select("file_id"))) == [
        (n,) for n in (*range(1, 11), 12)
    ]
    ingested, quarantined, current_uploads = (
        to_tuples(after.read(name).select("file_id", "lot"))
        for name in (
            VISITS.table,
            quarantine_table_name(VISITS),
            ingest.CURRENT_UPLOADS,
        )
    )
    assert [file_id for file_id, _ in quarantined] == [11]
    assert_same_rows(current_uploads, ingested + quarantined)


def test_zone_publishes_latest_valid_week_or_is_retracted(spark, tmp_path):
    job = StreamingJobHarness(spark, tmp_path, None, "export_files")
    file_ids = count()

    def make_uploads(zone, week, files=example.FILES):
        common_fields = {"zona": zone, "semana": WEEKS[week], "subido": MONDAY}
        return [
            dict(
                common_fields,
                file_id=next(file_ids),
                archivo=name,
                contenido=content.encode(),
            )
            for name, content in files.items()
        ]

    def run_batch(*files):
        job.deliver(export_files=list(files))
        assert (
            cli.main(["zones", "--inbox", str(tmp_path), "--output", job.output]) == 0
        )
        summaries_df = zones.summarize_zones(TableSet(spark, job.output))
        return sorted(
            to_tuples(summaries_df.filter("dataset = 'rojas'").drop("dataset"))
        )

    def expected_summary(zone, week):
        return zone, WEEKS[week], 7, 227.0

    truncated_files = {"CRM.csv": '"Tienda'}
    newer = make_uploads("Costa", 1)
    unrecognized = make_uploads("Sierra", 0, {"fotos.zip": ""})
    initial = [
        *make_uploads("Costa", 0),
        *make_uploads("Selva", 0),
        *newer[:4],
        *unrecognized,
    ]
    assert run_batch(*initial, initial[0]) == [
        expected_summary("Costa", 0),
        expected_summary("Selva", 0),
    ]
    assert run_batch(*newer) == [
        expected_summary("Costa", 1),
        expected_summary("Selva", 0),
    ]
    malformed = [
        *make_uploads("Costa", 1, truncated_files),
        *make_uploads("Selva", 0, truncated_files),
    ]
    assert run_batch(*malformed) == [expected_summary("Costa", 0)]

    tables = TableSet(spark, job.output)
    assert to_tuples(tables.read("funnel").select("zona").distinct()) == [("Costa",)]
    skip_reasons = [
        ("Costa", "broken"),
        ("Selva", "broken"),
        *[("Sierra", "no_file")] * 5,
    ]
    assert_same_rows(
        to_tuples(tables.read(zones.SKIPPED).select("zona", "status")), skip_reasons
    )


@pytest.mark.parametrize("is_committed", [False, True])
def test_interrupted_batch_is_applied_exactly_once(
    spark, tmp_path, monkeypatch, is_committed
):
    """Inject a failure just before or just after the table commit, in a job that uses Spark's
    state store and in one that keeps its state in tables."""
    original_rename = Folder.rename

    def failing_rename(folder, source, target):
        if is_committed:
            original_rename(folder, source, target)
        raise OSError("stopped")

    def run_with_failure(start, table, rows):
        (tmp_path / table).mkdir()
        job = StreamingJobHarness(spark, tmp_path / table, start, table)
        with monkeypatch.context() as patch:
            patch.setattr(Folder, "rename", failing_rename)
            with pytest.raises(StreamingQueryException, match="stopped"):
                job.run(**{table: rows})
        return job

    profile_job = run_with_failure(
        leads.start_market_profile, "crm_leads", [make_lead(cultivos="Vid")]
    )
    tables = profile_job.run(crm_leads=[make_lead(cultivos="Vid")])
    assert to_tuples(leads.market_profile_table(tables).read()) == [
        ("cultivos", "Vid", 2.0, 1)
    ]

    alerts_job = run_with_failure(
        alerts.start_rep_alerts, "rep_kpis", [make_kpi("2026-05", "0.5")]
    )
    tables = alerts_job.run(rep_kpis=[make_kpi("2026-04", "1")])
    assert to_tuples(alerts.read_active_alerts(tables)) == [
        ("rojas", "A5", "Sur", "Ana", 50.0)
    ]


def test_cli_processes_available_input_and_exits(spark, tmp_path):
    job = StreamingJobHarness(spark, tmp_path, None, "rep_kpis")
    job.deliver(rep_kpis=[make_kpi("2026-04", "0.25"), make_kpi("2026-05", "0.25")])
    assert (
        cli.main(
            ["stream", "rep_alerts", "--inbox", str(tmp_path), "--output", job.output]
        )
        == 0
    )
    active_alerts_df = alerts.read_active_alerts(TableSet(spark, job.output))
    assert to_tuples(active_alerts_df) == [("rojas", "A3", "Sur", "Ana", 25.0)]


def test_cli_ingests_any_sheet(spark, tmp_path):
    job = StreamingJobHarness(spark, tmp_path, None, "export_files")
    upload_key = {"zona": "Costa", "semana": MONDAY.date(), "archivo": "Ventas.csv"}
    job.deliver(
        export_files=[
            dict(upload_key, file_id=1, subido=MONDAY, contenido=b"Uso\nMixto\n")
        ]
    )
    arguments = [
        "ingest",
        "closed_deals",
        "--inbox",
        str(tmp_path),
        "--output",
        job.output,
    ]
    assert cli.main(arguments) == 0
    assert TableSet(spark, job.output).read("closed_deals").first().uso_dron == "Mixto"
