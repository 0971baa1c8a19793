"""Shared streaming utilities: file sources and an exactly-once sink into a `TableSet`."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from storepulse.storage.table_set import TableSet, TableWrite

BatchWrites = Callable[[DataFrame, TableSet], Mapping[str, TableWrite]]


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: str,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet files that land in `folder` as a stream with the given `schema`."""
    reader = spark.readStream.schema(schema)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return reader.parquet(folder)


def start_exactly_once_sink(
    df: DataFrame, output: str, table: str, build_writes: BatchWrites, every: str | None
) -> StreamingQuery:
    """Commit `build_writes(batch, tables)` exactly once per batch of new or updated rows in `df`.

    The batch ID is committed with the data, in the metadata of `table`. Spark replays a batch if
    it stops between that commit and its checkpoint commit; the stored ID makes replays idempotent.

    `every` is the trigger interval, such as `1 minute`. If set, the query runs until it is stopped.
    Otherwise it processes all available data and terminates.
    """

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        tables = TableSet(batch.sparkSession, output)
        last_committed_id = tables.notes(table).get("batch", -1)
        if batch_id < last_committed_id:
            raise RuntimeError(
                f"the checkpoint under {output} is older than its tables"
            )
        if batch_id == last_committed_id:
            # Stateful operators must still process the replayed batch to commit their own state.
            batch.write.format("noop").mode("append").save()
            return
        writes = build_writes(batch, tables)
        tables.commit({**writes, table: writes[table].noting(batch=batch_id)})

    return (
        df.writeStream.option(
            "checkpointLocation", f"{str(output).rstrip('/')}/_checkpoint"
        )
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        .outputMode("update")
        .foreachBatch(commit_batch)
        .start()
    )
