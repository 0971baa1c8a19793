"""Helpers for running array kernels in Spark tasks on chunks of bounded size."""

from __future__ import annotations

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter
from pathlib import Path
from weakref import WeakSet

import pyarrow as pa
from pyspark import Broadcast, SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

import storepulse
from storepulse.llm.kernels.arrays import find_run_offsets
from storepulse.llm.kernels.strings import CHUNK_BYTES, chunk_texts
from storepulse.operators.skew import get_target_partitions, union_all
from storepulse.storage.paths import Folder
from storepulse.storage.scratch import get_checkpoint_dir

# Below Spark's 64 MB default because the JVM and Python worker each hold several copies of a batch.
BATCH_BYTES = 8 << 20
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

Schema = StructType | str
BatchHandler = Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]]

_SHIPPED_CONTEXTS: WeakSet[SparkContext] = WeakSet()


def prepare_session(spark: SparkSession) -> None:
    """Configure a session to run kernels, preserving any explicitly set Arrow batch size."""
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, BATCH_BYTES)
    _ship_library(spark)


def _ship_library(spark: SparkSession) -> None:
    """Ship the package to executors so they can import the kernels without having it installed."""
    package_dir = Path(storepulse.__file__).parent
    is_archive = not package_dir.is_dir()
    if is_archive or spark.sparkContext in _SHIPPED_CONTEXTS:
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    folder = Folder(spark, get_checkpoint_dir(spark))
    name = f"library-{uuid.uuid4().hex}.zip"
    folder.create_bytes(name, buffer.getvalue())
    spark.sparkContext.addPyFile(f"{folder.path}/{name}")
    _SHIPPED_CONTEXTS.add(spark.sparkContext)


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model and ship the code it needs. Its parameters must bound its size."""
    prepare_session(spark)
    return spark.sparkContext.broadcast(model)


def sanitize_text(text_col: str = "text") -> Column:
    """Normalize text for all operators: null becomes empty, and invalid UTF-8 becomes U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(text_col).cast("string"), F.lit("")))


def text_digest() -> Column:
    """Return a `digest` column containing a 16-byte hash of the full text."""
    return F.unhex(F.substring(F.sha2(sanitize_text(), 256), 1, 32)).alias("digest")


def map_texts(
    spark: SparkSession,
    kernel: Callable[[pa.Array], pa.Array],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply `kernel` to the `text` column as an Arrow UDF, producing one value per text.

    The kernel is broadcast with the model it is bound to, and receives whole texts in chunks of
    about `chunk_bytes`. The other columns never leave the JVM.
    """
    broadcast_kernel = share(spark, kernel)

    @F.arrow_udf(return_type)
    def text_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from map(broadcast_kernel.value, chunk_texts(texts, chunk_bytes))

    # Mark as nondeterministic, or the optimiser copies the UDF into inferred filters and runs it twice.
    return text_kernel.asNondeterministic()(sanitize_text())


def block_number(first_row: int) -> int:
    """Return a unique shard id for a block of rows, hashed to distribute blocks across tasks."""
    hashed = first_row * 0x9E3779B97F4A7C15 % (1 << 63)
    return hashed ^ hashed >> 33


def map_shards(
    df: DataFrame,
    kernel: Callable[[pa.Table], Iterable[pa.RecordBatch]],
    schema: Schema,
) -> DataFrame:
    """Apply `kernel` to the rows of each `shard`. The caller must bound the shard size."""

    def shard_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _group_batches_by_shard(batches):
            yield from kernel(pa.Table.from_batches(shard))

    return _partition_round_robin(df).mapInArrow(shard_kernel, schema)


def probe_shards(
    build_df: DataFrame,
    probe_df: DataFrame,
    index_shard: Callable[[pa.Table], BatchHandler],
    schema: Schema,
) -> DataFrame:
    """Stream any number of `probe_df` rows against the `build_df` rows in the same `shard`.

    `index_shard` indexes a shard's build rows once and returns a handler for probe batches. The
    build side is therefore shuffled once and is the only side that must fit in task memory. Probes
    for a shard with no build rows produce no output.
    """
    sides = ("held", build_df), ("probe", probe_df)
    combined = union_all(
        df.select("shard", F.struct("*").alias(side)) for side, df in sides
    )

    def probe_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _group_batches_by_shard(batches):
            build_batches, handler = [], None
            for batch in shard:
                if build_count := batch["probe"].null_count:
                    build_batches.append(
                        pa.RecordBatch.from_struct_array(batch["held"][:build_count])
                    )
                if build_batches and build_count < len(batch):
                    handler = handler or index_shard(
                        pa.Table.from_batches(build_batches)
                    )
                    yield from handler(
                        pa.RecordBatch.from_struct_array(batch["probe"][build_count:])
                    )

    return _partition_round_robin(combined, F.isnull("held")).mapInArrow(
        probe_kernel, schema
    )


def _partition_round_robin(df: DataFrame, *sort_cols: Column) -> DataFrame:
    """Assign shards to partitions round-robin, since hash partitioning can leave tasks idle."""
    prepare_session(df.sparkSession)
    num_partitions = get_target_partitions(df.sparkSession)
    partitioned = df.repartitionById(
        num_partitions, F.pmod("shard", num_partitions).cast("int")
    )
    return partitioned.sortWithinPartitions("shard", *sort_cols)


def _group_batches_by_shard(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Iterator[pa.RecordBatch]]:
    def iter_slices() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            shard_ids = batch["shard"].to_numpy()
            for start, end in pairwise(find_run_offsets(shard_ids).tolist()):
                yield shard_ids[start], batch.slice(start, end - start)

    return (
        map(itemgetter(1), shard) for _, shard in groupby(iter_slices(), itemgetter(0))
    )


def bounded_sample(df: DataFrame, size: int, *keys: str) -> DataFrame:
    """Sample at most `size` rows, ordered by a hash of `keys` and independent of partitioning.

    Tasks filter to the low end of the hash range, so their output does not grow with the table.
    """
    hash_fraction = F.shiftrightunsigned(
        F.xxhash64(*keys, F.lit("sample")), 11
    ) / float(1 << 53)
    num_distinct = df.select(F.approx_count_distinct(hash_fraction)).first()[0]
    return (
        df.filter(hash_fraction < (2 * size + 20) / max(num_distinct, 1))
        .orderBy(hash_fraction)
        .limit(size)
    )
