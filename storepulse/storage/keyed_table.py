"""Bucketed tables that support inserts, updates and deletes by key."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.operators.skew import HotKeys, require_same_types, total_bytes
from storepulse.session import with_settings
from storepulse.storage.scratch import materialize
from storepulse.storage.table_set import TableSet, TableWrite

# Config key for a new table's minimum bucket count. Defaults to one per core.
BUCKETS_SETTING = "spark.storepulse.buckets"

# Config key for the average bucket size above which the bucket count is increased.
BUCKET_BYTES_SETTING = "spark.storepulse.bucketBytes"
DEFAULT_BUCKET_BYTES = 256 * 1024 * 1024

# Maximum number of key hashes to broadcast, at eight bytes per row.
MAX_BROADCAST_KEYS = 2_000_000

# Larger batches broadcast a Bloom filter of MAX_BROADCAST_KEYS 64-bit words. Above this many keys
# per word, most rows would pass the filter as false positives.
_MAX_KEYS_PER_WORD = 32

# Copying rows without a shuffle adds a small file per bucket, so compact periodically.
_COMPACT_EVERY = 16

# Target bytes of row data that each task sorts during the initial load.
LOAD_TASK_BYTES = 64 * 1024 * 1024

# Spark's writer sorts a task's rows by bucket, and one split of compressed files can exceed task
# memory. Tables above this size are therefore copied with concurrent writers, one per bucket.
# By default a split has at most 32 files; above the writer limit Spark falls back to sorting.
MAX_SORTED_COPY_BYTES = 4 * 1024 * 1024
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "40"}

_BUCKET = "bucket"


def get_min_buckets(spark: SparkSession) -> int:
    """Return the minimum bucket count for a table."""
    return (
        int(spark.conf.get(BUCKETS_SETTING, "0"))
        or spark.sparkContext.defaultParallelism
    )


def scale_bucket_count(spark: SparkSession, buckets: int, size: int) -> int:
    """Double `buckets` until `size` bytes fit within the per-bucket size limit."""
    max_bucket_bytes = int(
        spark.conf.get(BUCKET_BYTES_SETTING, str(DEFAULT_BUCKET_BYTES))
    )
    return buckets << (size // (buckets * max_bucket_bytes)).bit_length()


@dataclass
class KeyedTable:
    """A table in a `TableSet`, hash-bucketed so that a batch rewrites only the affected buckets.

    Write methods return a `TableWrite` and change nothing until the caller commits it, so several
    tables can be committed together.

    Attributes:
        tables: The table set that contains the table.
        name: The table name.
        keys: The primary key columns.
        locality: SQL bucketing expressions over the keys; defaults to the keys. Rows that tend to
            change together, such as those of one month, should have the same values.
        initial_buckets: The minimum bucket count. The count doubles whenever buckets exceed the
            size limit, so the cost of a batch doesn't grow with the table.
        format: A Spark file format.
    """

    tables: TableSet
    name: str
    keys: Sequence[str]
    locality: Sequence[str] = ()
    initial_buckets: int = 0
    format: str = "parquet"

    @property
    def bucket_count(self) -> int:
        """The current number of buckets."""
        stored_count = self.tables.notes(self.name).get("buckets")
        return (
            stored_count or self.initial_buckets or get_min_buckets(self.tables.spark)
        )

    def _bucket(self, count: int) -> Column:
        return F.expr(f"pmod(hash({', '.join(self.locality or self.keys)}), {count})")

    def _buckets_for(self, size: int) -> int:
        return scale_bucket_count(self.tables.spark, self.bucket_count, size)

    def read(self) -> DataFrame:
        """Read the table without its bucket column."""
        return self.tables.read(self.name).drop(_BUCKET)

    def replace(
        self,
        rows: DataFrame,
        buckets: Sequence[int] | None = None,
        bucket_count: int = 0,
    ) -> TableWrite:
        """Overwrite the given buckets with `rows`, or the whole table using any bucket count."""
        count = bucket_count or self.bucket_count
        # Rebalancing coalesces a small bucket into one file and splits a large one across tasks.
        bucketed_df = rows.withColumn(_BUCKET, self._bucket(count)).hint(
            "rebalance", _BUCKET
        )
        return self._write(bucketed_df, buckets, count)

    def _write(
        self, rows: DataFrame, buckets: Sequence[int] | None, count: int
    ) -> TableWrite:
        # Every merge rewrites its buckets, so stronger compression pays off each time.
        options = {"compression": "zstd"} if self.format == "parquet" else {}
        return TableWrite(
            rows, self.format, (_BUCKET,), buckets, options=options
        ).noting(buckets=count)

    def everything(self) -> AffectedSlice:
        """Return a slice covering the whole table, for changes that affect every row."""
        return AffectedSlice(
            self, range(self.bucket_count) if self.name in self.tables else None
        )

    def affected_by(self, batch: DataFrame) -> AffectedSlice:
        """Return the slice of the table that contains the keys in `batch`.

        The key hashes are broadcast, or a bounded-size Bloom filter for large batches, so other
        rows in the affected buckets are copied without a shuffle. A batch that would saturate the
        filter selects whole buckets. When the bucket count needs to grow, the slice covers the
        entire table so that it can be rebucketed.
        """
        if self.name not in self.tables:
            size = batch.select(total_bytes(batch)).first()[0]
            return AffectedSlice(self, regrouped_into=self._buckets_for(size))
        require_same_types(self.keys, batch.schema, self.tables.schema(self.name))
        if (
            required_buckets := self._buckets_for(self.tables.size(self.name))
        ) > self.bucket_count:
            return replace(self.everything(), regrouped_into=required_buckets)
        affected_buckets = F.collect_set(self._bucket(self.bucket_count))
        buckets, size = batch.agg(affected_buckets, F.count("*")).first()
        saturates_filter = size > MAX_BROADCAST_KEYS * _MAX_KEYS_PER_WORD
        if saturates_filter or self.tables.version % _COMPACT_EVERY == 0:
            return AffectedSlice(self, buckets)
        if size > MAX_BROADCAST_KEYS:
            return AffectedSlice(
                self, buckets, KeyFilter.bloom(batch, self.keys, MAX_BROADCAST_KEYS)
            )
        return AffectedSlice(self, buckets, KeyFilter.of_hashes(batch, self.keys))

    def merge(
        self, batch: DataFrame, merge_fn: Callable[[DataFrame], DataFrame]
    ) -> TableWrite:
        """Merge a batch into the table. The batch is evaluated more than once.

        `merge_fn` must reduce any mix of existing and new rows to one row per key, preserving
        the columns.
        """
        affected = self.affected_by(batch)
        return affected.replaced_by(merge_fn(affected.together_with(batch)))

    def load_or_merge(
        self, batch: DataFrame, merge_fn: Callable[..., DataFrame]
    ) -> TableWrite:
        """Like `merge`, but the initial load is deduplicated and bucketed in the same shuffle.

        The task count scales with the batch size, so each task sorts its partition in memory.
        `merge_fn` must also accept `scope`: columns to group by before the keys, and to retain.
        """
        if self.name in self.tables:
            return self.merge(batch, merge_fn)
        size = batch.select(total_bytes(batch)).first()[0]
        count = self._buckets_for(size)
        if hot_keys := HotKeys.find(batch, self.keys):
            is_hot = hot_keys.holds(self.keys)
            batch = batch.filter(~is_hot).unionByName(merge_fn(batch.filter(is_hot)))
        num_partitions = max(count, size // LOAD_TASK_BYTES + 1)
        bucketed_df = batch.withColumn(_BUCKET, self._bucket(count))
        partitioned_df = bucketed_df.repartitionByRange(
            num_partitions, _BUCKET, *self.keys
        )
        return self._write(merge_fn(partitioned_df, scope=[_BUCKET]), None, count)

    def upsert(self, rows: DataFrame) -> TableWrite:
        """Insert `rows`, replacing existing rows that have the same non-null keys."""
        rows = materialize(rows)
        affected = self.affected_by(rows)
        return affected.replaced_by(affected.overlaid_with(rows))


@dataclass(frozen=True)
class KeyFilter:
    """A key membership filter, applied by joining `entries` on `matches`. Has false positives."""

    entries: DataFrame
    matches: Column

    @classmethod
    def of_hashes(cls, batch: DataFrame, keys: Sequence[str]) -> KeyFilter:
        """Build a filter with one key hash per row of `batch`."""
        key_hash = F.xxhash64(*keys)
        return cls(
            batch.select(key_hash.alias("key_hash")), key_hash == F.col("key_hash")
        )

    @classmethod
    def bloom(cls, batch: DataFrame, keys: Sequence[str], words: int) -> KeyFilter:
        """Build a Bloom filter of up to `words` 64-bit words. A key sets three bits in one word."""
        hash_sql = f"xxhash64({', '.join(keys)})"
        word_index = F.expr(f"pmod(shiftright({hash_sql}, 18), {words})")
        mask_sql = " | ".join(
            f"shiftleft(1L, int(shiftright({hash_sql}, {shift}) & 63))"
            for shift in (0, 6, 12)
        )
        entries_df = batch.groupBy(word_index.alias("key_word")).agg(
            F.expr(f"bit_or({mask_sql}) AS key_bits")
        )
        has_bits = F.expr(f"(key_bits | {mask_sql}) = key_bits")
        return cls(
            materialize(entries_df), (word_index == F.col("key_word")) & has_bits
        )


@dataclass(frozen=True)
class AffectedSlice:
    """The slice of a table that a batch may change. It can include keys that aren't in the batch.

    Attributes:
        table: The target table.
        buckets: The buckets containing the slice. None creates the table without existing rows.
        key_filter: Selects keys within those buckets. None selects the whole buckets.
        regrouped_into: The new bucket count, if the slice covers the whole table.
    """

    table: KeyedTable
    buckets: Sequence[int] | None = None
    key_filter: KeyFilter | None = None
    regrouped_into: int = 0

    def in_table(self, name: str) -> AffectedSlice:
        """Return the same slice of a companion table, which is always written with this one."""
        return replace(self, table=replace(self.table, name=name))

    def rows(self) -> DataFrame:
        """Read the slice's existing rows. Only valid when `buckets` is not None."""
        return self._in_buckets("left_semi").drop(_BUCKET)

    def together_with(self, batch: DataFrame) -> DataFrame:
        """Union `batch` with the slice's existing rows."""
        return batch if self.buckets is None else batch.unionByName(self.rows())

    def overlaid_with(self, rows: DataFrame) -> DataFrame:
        """Return the slice with `rows` upserted, keeping only the columns of `rows`."""
        if self.buckets is None:
            return rows
        unmatched_df = self.rows().join(rows, list(self.table.keys), "left_anti")
        return rows.unionByName(unmatched_df.select(*rows.columns))

    def whole_buckets(self) -> AffectedSlice:
        """Expand the slice to whole buckets, which include all rows with the same `locality`."""
        return replace(self, key_filter=None)

    def replaced_by(self, rows: DataFrame) -> TableWrite:
        """Build a write that replaces the slice with `rows`."""
        if self.regrouped_into:
            return self.table.replace(rows, bucket_count=self.regrouped_into)
        write = self.table.replace(rows, self.buckets)
        if self.key_filter is None:
            return write
        merged_df = write.rows.unionByName(self._in_buckets("left_anti"))
        if self.table.tables.size(self.table.name) > MAX_SORTED_COPY_BYTES:
            merged_df = with_settings(merged_df, _CONCURRENT_WRITER_SETTINGS)
        return replace(write, rows=merged_df)

    def _in_buckets(self, join_type: str) -> DataFrame:
        existing_df = self.table.tables.read(self.table.name, self.buckets)
        if self.key_filter is None:
            return existing_df
        return existing_df.join(
            F.broadcast(self.key_filter.entries), self.key_filter.matches, join_type
        )
