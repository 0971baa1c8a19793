"""Utilities for handling data skew, where one key accounts for a large share of the rows.

Sums and counts need no special handling, because each task partially aggregates its rows before
the shuffle. This module is for operations that produce one output row per input row.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import starmap

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from storepulse.storage.scratch import materialize

# Session config key for the maximum measured size of a broadcast lookup table.
BROADCAST_BYTES_CONF = "spark.storepulse.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024

# Session config key for the row count above which a key is split across tasks.
HOT_KEY_ROWS_CONF = "spark.storepulse.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 100_000

# Only the largest keys are split: up to this many, or one per task if there are more tasks. Any
# remaining key has fewer rows than an average task and is processed normally, with the same result.
MAX_HOT_KEYS = 1_000

_SAMPLED_ROWS_PER_HOT_KEY = 100


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count above which a key is split across tasks."""
    return int(spark.conf.get(HOT_KEY_ROWS_CONF, str(DEFAULT_HOT_KEY_ROWS)))


def get_target_partitions(spark: SparkSession) -> int:
    """Return a partition count large enough to use every core in the cluster."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def repartition_across_cores(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small but compute-heavy DataFrame that AQE would coalesce into one task."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *keys)


def repartition_small_scan(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a scan only if it would leave at least half of the cores idle."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        repartition_across_cores(df, *keys)
        if 2 * df.rdd.getNumPartitions() <= num_cores
        else df
    )


def require_same_types(
    keys: Sequence[str], left: StructType, right: StructType
) -> None:
    """Raise TypeError if key types differ: equal values can hash differently, e.g. int and bigint."""
    if mismatched_keys := [
        key for key in keys if left[key].dataType != right[key].dataType
    ]:
        raise TypeError(
            f"the two sides differ in the types of the keys {mismatched_keys}"
        )


def _key_hash(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(keys) or '0'})"


@dataclass(frozen=True)
class HotKeys:
    """Hashes of the keys that have too many rows for a single task.

    They only affect partitioning. A key missed by sampling or a hash collision can change a job's
    performance, but never its result.
    """

    hashes: tuple[int, ...] = ()

    @classmethod
    def find(cls, df: DataFrame, keys: Sequence[str]) -> HotKeys:
        """Detect hot keys from sampled row counts, in one pass over the key columns."""
        return cls._larger_than(df, keys, get_hot_key_threshold(df.sparkSession))

    @classmethod
    def of_stored(cls, df: DataFrame, keys: Sequence[str]) -> HotKeys:
        """Like `find`, but also flag keys above the average task size. `df` should be cheap to count."""
        spark = df.sparkSession
        avg_rows_per_task = max(
            df.count() // get_target_partitions(spark), _SAMPLED_ROWS_PER_HOT_KEY
        )
        return cls._larger_than(
            df, keys, min(avg_rows_per_task, get_hot_key_threshold(spark))
        )

    @classmethod
    def _larger_than(
        cls, df: DataFrame, keys: Sequence[str], threshold: int
    ) -> HotKeys:
        fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / threshold)
        sample_df = df.selectExpr(f"{_key_hash(keys)} AS hash").sample(fraction, seed=0)
        hot_key_counts = (
            sample_df.groupBy("hash").count().filter(f"count > {threshold * fraction}")
        )
        max_keys = max(MAX_HOT_KEYS, get_target_partitions(df.sparkSession))
        return cls(
            tuple(
                row.hash
                for row in hot_key_counts.orderBy(F.desc("count")).take(max_keys)
            )
        )

    def __bool__(self) -> bool:
        return bool(self.hashes)

    def holds(self, keys: Sequence[str]) -> Column:
        """Return a non-null predicate that is true for rows with a hot key."""
        if not self:
            return F.lit(False)
        return F.expr(
            f"{_key_hash(keys)} IN ({', '.join(f'{h}L' for h in self.hashes)})"
        )

    def join(
        self,
        df: DataFrame,
        lookup_df: DataFrame,
        keys: Sequence[str],
        how: str = "inner",
    ) -> DataFrame:
        """Perform an inner, left, semi or anti join of `df` to a lookup with one row per key.

        Hot keys are salted across all tasks, and their lookup rows are replicated for each salt.
        """
        require_same_types(keys, df.schema, lookup_df.schema)
        if not self:
            return df.join(lookup_df, list(keys), how)
        num_salts = F.when(
            self.holds(keys), get_target_partitions(df.sparkSession)
        ).otherwise(1)
        # Include the partition ID so that exact duplicates can get different salts.
        salt = F.pmod(F.hash(*df.columns, F.spark_partition_id()), num_salts)
        all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
        salted_df = df.withColumn("salt", salt)
        return salted_df.join(
            lookup_df.withColumn("salt", all_salts), [*keys, "salt"], how
        ).drop("salt")


def balanced_join(
    materialized_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join materialized rows to a lookup of any size, salting keys above the average task size."""
    return HotKeys.of_stored(materialized_df, keys).join(
        materialized_df, lookup_df, keys, how
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether the measured (not estimated) size of `df` is within the broadcast threshold."""
    max_bytes = int(
        df.sparkSession.conf.get(BROADCAST_BYTES_CONF, str(DEFAULT_BROADCAST_BYTES))
    )
    return df.select(total_bytes(df)).first()[0] <= max_bytes


def total_bytes(df: DataFrame) -> Column:
    """Return an aggregate for the in-memory size of `df`, erring high for nested values."""

    def build_size_sql(col_name: str, dtype: str) -> str:
        if dtype in ("string", "binary"):
            return f"16 + coalesce(octet_length({col_name}), 0)"
        return (
            f"16 + 8L * coalesce(length(string({col_name})), 0)"
            if "<" in dtype
            else "16"
        )

    return F.expr(f"coalesce(sum({' + '.join(starmap(build_size_sql, df.dtypes))}), 0)")


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed `df` to a lookup with one row per key.

    The lookup is materialized first. If it is small enough, it is broadcast to avoid shuffling
    `df`. Otherwise, the hot keys in `df` are detected and salted.
    """
    lookup_df = materialize(lookup_df)
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), list(keys), how)
    return HotKeys.find(df, keys).join(df, lookup_df, keys, how)


def expand_copies(
    df: DataFrame, count_col: str, may_be_large: bool = True
) -> DataFrame:
    """Replicate each row by its `count_col` value, adding a 1-based index column `copy`.

    This is the inverse of `groupBy(...).count()`. Rows with very large counts are first split into
    chunks, which are exploded in parallel.
    """
    if not may_be_large:
        return df.selectExpr("*", f"explode(sequence(1L, {count_col})) AS copy")
    chunk_size = get_hot_key_threshold(df.sparkSession)
    expanded_hot_df = (
        df.filter(f"{count_col} > {chunk_size}")
        .selectExpr(
            "*", f"explode(sequence(1L, {count_col}, {chunk_size}L)) AS first_copy"
        )
        .repartition(get_target_partitions(df.sparkSession), *df.columns, "first_copy")
        .selectExpr(
            *df.columns,
            f"explode(sequence(first_copy, least(first_copy + {chunk_size - 1}, {count_col}))) AS copy",
        )
    )
    return expand_copies(
        df.filter(f"{count_col} <= {chunk_size}"), count_col, False
    ).unionByName(expanded_hot_df)
