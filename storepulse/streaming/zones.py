"""Refreshing each zone's dashboard as soon as its five exports have arrived.

A folder's files may come in different batches, and a faulty upload makes a zone fall back to an
earlier week. So all uploads are kept, by week, beside a catalog of the current ones. A batch
inspects only its own files, and reads one folder for each zone that it names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from storepulse.functions.literals import nested_literal
from storepulse.jobs.refresh import DATASETS, compute_control_totals, build_sections
from storepulse.jobs.zones import build_export
from storepulse.operators.dashboard import Dashboard
from storepulse.operators.skew import join_lookup
from storepulse.sources.settings import HeaderMap
from storepulse.sources.uploads import FOLDER_KEY, Uploads, current
from storepulse.storage.growing_table import TimePartitionedTable
from storepulse.storage.keyed_table import KeyedTable
from storepulse.storage.scratch import materialize
from storepulse.storage.table_set import TableSet, TableWrite
from storepulse.streaming.runtime import start_exactly_once_sink
from storepulse.thresholds import DEFAULT_THRESHOLDS, PUBLISHED_TYPE, Thresholds

ZONES = "zones"
SKIPPED = "skipped_folders"

_CATALOG = "catalog"
_FILES = "files"


def start_zone_refresh(
    files: DataFrame,
    header_map: HeaderMap,
    output: str,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    every: str | None = None,
) -> StreamingQuery:
    """Keep the dashboard of each zone's latest usable folder, as JSON records with their `zona`.

    `ZONES` has each published zone's week and thresholds, and `SKIPPED` says what is wrong with
    the other folders. All tables change in one commit, so a dashboard never mixes two weeks.
    """

    def writes(batch: DataFrame, tables: TableSet) -> dict[str, TableWrite]:
        # Files under other names are listed too, so that their folder is reported as incomplete.
        arrived = Uploads(batch, header_map, lists_strays=True).catalog
        zones = KeyedTable(tables, _CATALOG, ["zona"], format="json").affected_by(
            arrived
        )
        catalog = materialize(current(zones.together_with(arrived)))

        # An upload that is delivered again is stored only once.
        fresh = catalog.select("file_id")
        if _CATALOG in tables:
            fresh = fresh.join(zones.rows(), "file_id", "left_anti")
        new_files = join_lookup(batch, fresh, ["file_id"], "left_semi").dropDuplicates(
            ["file_id"]
        )
        new_files, new_weeks = _materialize_and_collect_weeks(new_files)
        stored = TimePartitionedTable(tables, _FILES, "semana")

        known = Uploads(catalog, header_map, catalog)
        newest = (
            known.usable_folders().groupBy("zona").agg(F.expr("max(semana) AS semana"))
        )
        newest, needed_weeks = _materialize_and_collect_weeks(newest)
        needed = join_lookup(
            stored.together_with(new_files, needed_weeks), newest, FOLDER_KEY
        )
        export = build_export(Uploads(needed, header_map, catalog), newest)
        published = build_sections(Dashboard.of(export, thresholds, ["zona"])) | {
            ZONES: newest.withColumn(
                "umbrales", nested_literal(thresholds.published(), PUBLISHED_TYPE)
            ),
            SKIPPED: known.faults(),
            _CATALOG: catalog,
        }
        replaced = {
            name: zones.in_table(name).replaced_by(rows)
            for name, rows in published.items()
        }
        return replaced | {_FILES: stored.add(new_files, new_weeks)}

    return start_exactly_once_sink(files, output, ZONES, writes, every)


def _materialize_and_collect_weeks(rows: DataFrame) -> tuple[DataFrame, list]:
    """`rows` materialized, and their non-null weeks, which the same job collects."""
    seen = Observation()
    rows = materialize(rows.observe(seen, F.collect_set("semana").alias("weeks")))
    return rows, seen.get["weeks"]


def summarize_zones(tables: TableSet) -> DataFrame:
    """For each published zone: its week, and the row count and control total of each dataset."""
    zones = tables.read(ZONES).select(
        *FOLDER_KEY, F.explode(F.lit(list(DATASETS))).alias("dataset")
    )
    totals = zones.join(
        compute_control_totals(tables.read, ["zona"]), ["zona", "dataset"], "left"
    )
    return totals.select(*zones.columns, "row_count", "total").fillna(0)
