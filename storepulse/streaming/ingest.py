"""Ingest a sheet's files into a typed table as they are uploaded."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from storepulse.jobs.ingest import quarantine_table_name, read_typed_records
from storepulse.operators.skew import join_lookup
from storepulse.sources.settings import HeaderMap
from storepulse.sources.sheets import Sheet
from storepulse.sources.uploads import ACCEPTED, FILE_KEY, FOLDER_KEY, Uploads, current
from storepulse.storage.keyed_table import scale_bucket_count, get_min_buckets
from storepulse.storage.scratch import materialize
from storepulse.storage.table_set import TableSet, TableWrite, partitioned_write
from storepulse.streaming.runtime import start_exactly_once_sink

CURRENT_UPLOADS = "current_uploads"

# The partition column and unit of overwrite: one week's folders for one bucket of zones.
_FILE_GROUP = "lot"


def read_ingested_records(tables: TableSet, sheet: Sheet) -> DataFrame:
    """Read the records written by `start_ingest`."""
    return tables.read(sheet.table).drop(_FILE_GROUP)


def start_ingest(
    files: DataFrame,
    header_map: HeaderMap,
    sheet: Sheet,
    output: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that syncs `sheet.table` with the records of each folder's latest upload.

    `CURRENT_UPLOADS` tracks the latest upload, so an older one that arrives late is ignored.
    A newer upload removes the folder's existing rows even if it is itself rejected and quarantined.
    An upload rewrites only the partition for its week and zone bucket. Once a week outgrows its
    buckets, the next batch doubles the bucket count and repartitions the table.
    """

    def build_writes(batch: DataFrame, tables: TableSet) -> dict[str, TableWrite]:
        prev_buckets = tables.notes(sheet.table).get("buckets") or get_min_buckets(
            batch.sparkSession
        )
        num_buckets = scale_bucket_count(
            batch.sparkSession,
            prev_buckets,
            _max_week_size(tables, sheet, prev_buckets),
        )
        file_group = F.expr(
            f"unix_date(semana) * {num_buckets}L + pmod(hash(zona), {num_buckets})"
        )
        uploads = Uploads(batch, header_map)
        incoming = uploads.catalog.withColumn(_FILE_GROUP, file_group)
        partitions = (
            incoming.agg(F.collect_set(_FILE_GROUP)).first()[0]
            if num_buckets == prev_buckets
            else None
        )
        candidates = incoming.selectExpr(
            *FILE_KEY,
            "file_id",
            "subido",
            "status",
            "lacking",
            _FILE_GROUP,
            "true AS is_new",
        )
        if CURRENT_UPLOADS in tables:
            existing = tables.read(CURRENT_UPLOADS, partitions).selectExpr(
                "*", "false AS is_new"
            )
            candidates = candidates.unionByName(existing)
        latest = materialize(current(candidates))

        def assign_file_groups(df: DataFrame) -> DataFrame:
            return df.withColumn(_FILE_GROUP, file_group).hint("rebalance", _FILE_GROUP)

        replaced_folders = latest.filter("is_new").select(*FOLDER_KEY)
        records = assign_file_groups(
            read_typed_records(uploads, sheet, replaced_folders)
        )
        if sheet.table in tables:
            retained = join_lookup(
                tables.read(sheet.table, partitions),
                replaced_folders,
                FOLDER_KEY,
                "left_anti",
            )
            records = records.unionByName(
                retained
                if num_buckets == prev_buckets
                else assign_file_groups(retained)
            )
        rejected = latest.filter(f"status != '{ACCEPTED}'").drop("subido", "is_new")
        return {
            sheet.table: partitioned_write(records, _FILE_GROUP, partitions).noting(
                buckets=num_buckets
            ),
            CURRENT_UPLOADS: partitioned_write(
                assign_file_groups(latest.drop("is_new")), _FILE_GROUP, partitions
            ),
            quarantine_table_name(sheet): partitioned_write(
                assign_file_groups(rejected), _FILE_GROUP, partitions
            ),
        }

    sheet_uploads = Uploads(files, header_map).of_sheet(sheet)
    return start_exactly_once_sink(
        sheet_uploads.files, output, sheet.table, build_writes, every
    )


def _max_week_size(tables: TableSet, sheet: Sheet, num_buckets: int) -> int:
    bytes_by_week = Counter()
    for file_group, size in tables.partition_sizes(sheet.table):
        bytes_by_week[int(file_group) // num_buckets] += size
    return max(bytes_by_week.values(), default=0)
