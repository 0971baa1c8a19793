"""Checkpointing and staging of intermediate results in storage that survives executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from storepulse.session import with_settings

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Each task keeps a writer open per output partition instead of sorting, and divides Parquet's
# default row group buffer among them. Above this many partitions Spark falls back to sorting.
_MAX_OPEN_FILES = 32
_CONCURRENT_WRITER_SETTINGS = {
    "spark.sql.maxConcurrentOutputFileWriters": str(_MAX_OPEN_FILES)
}
_ROW_GROUP_BYTES = 128 * 1024 * 1024 // _MAX_OPEN_FILES


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that the cluster names in `spark.checkpoint.dir`.

    Only a local session may leave it unset, since only there is a temporary folder shared by all
    tasks.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="storepulse-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly write `df` to a reliable checkpoint and truncate its lineage."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def stage(df: DataFrame, prefix: str, by: Sequence[str] = ()) -> DataFrame:
    """Like `materialize`, but write Parquet so that reads of wide tables can prune columns.

    `by` lists low-cardinality partition columns, so filters on them use partition pruning.
    """
    path = new_scratch_path(df.sparkSession, prefix)
    if by:
        writer = with_settings(df, _CONCURRENT_WRITER_SETTINGS).write.partitionBy(*by)
        writer.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(path)
    else:
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stage_bucketed(
    df: DataFrame, prefix: str, key: str, bucket_count: int
) -> DataFrame:
    """Like `stage`, but bucket by `key` so that repeated aggregations on it avoid a shuffle.

    Bucketing metadata requires the catalog, so a table is registered and dropped once resolved.
    """
    spark = df.sparkSession
    table_name = f"scratch_{uuid.uuid4().hex}"
    path = new_scratch_path(spark, prefix)
    writer = df.write.bucketBy(bucket_count, key)
    writer.saveAsTable(table_name, format="parquet", path=path, compression="zstd")
    try:
        return spark.table(table_name).select("*")
    finally:
        spark.sql(f"DROP TABLE {table_name}")


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each query, for loops that persist every result.

    Otherwise shuffle files accumulate until the next garbage collection on the driver.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)
