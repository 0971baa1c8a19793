"""Hash index of benchmark items, stored as Spark tables to scale to benchmarks of any size.

Items with a common prompt share most of their buckets, so a text containing only that prompt would
be aligned against all of them. To avoid this, hot buckets are split: their items are indexed by
their rarest unigrams or bigrams instead, and a text that hits a hot bucket probes with its nearby
words. Each item is indexed by one more non-overlapping n-gram than the number of allowed edits, so
every near-duplicate retains at least one of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storepulse.llm.kernels.arrays import list_array, offsets_to_group_ids, struct_array
from storepulse.llm.kernels.strings import pack_values, unpack_values
from storepulse.llm.kernels.windows import (
    FILTER_SPANS,
    KeyFilter,
    ProbeKeyGenerator,
    Sequences,
    SizeClass,
    allowed_edits,
    split_into_windows,
    assign_size_classes,
)
from storepulse.llm.tasks import map_texts
from storepulse.operators.skew import balanced_join, total_bytes
from storepulse.storage.scratch import stage

_HOT_KEY_THRESHOLD = 8
_FILTER_BITS_PER_KEY = 64
_ENTRY_SCHEMA = "key long, item long, offset long, length long, allowed long"


@dataclass(frozen=True)
class BenchmarkIndex:
    """Staged index tables, with items that tokenize identically deduplicated into one `item`.

    `items` holds each item's packed `words`, and `ids` maps it to its `item_id` values. `entries`
    indexes it by `key`, with the `offset` of the keyed words, its `length` and its `allowed` edits.
    """

    items: DataFrame
    ids: DataFrame
    entries: DataFrame
    prober: ProbeKeyGenerator
    share: float

    @classmethod
    def build(
        cls,
        benchmark: DataFrame,
        max_edit_ratio: float,
        target_recall: float,
        filter_bytes: int,
    ) -> BenchmarkIndex:
        """Index all items with at least one word, capping each key filter at `filter_bytes`."""
        tokenized = map_texts(
            benchmark.sparkSession, _tokenize_items, "words binary, sizes array<long>"
        )
        rows = benchmark.select(F.col("item_id").cast("long"), tokenized.alias("read"))
        rows = stage(
            rows.select("item_id", "read.*").filter("size(sizes) > 0"), "benchmark"
        )
        items = (
            rows.select("words")
            .distinct()
            .withColumn("item", F.monotonically_increasing_id())
        )
        items = stage(items, "items")
        ids = balanced_join(rows.select("item_id", "words"), items, ["words"])

        class_ids = rows.select(F.explode("sizes")).distinct().collect()
        size_classes = [
            SizeClass.calibrated(n, max_edit_ratio, target_recall)
            for (n,) in sorted(class_ids)
        ]
        entries = stage(
            _build_window_entries(items, size_classes, max_edit_ratio), "buckets"
        )
        hot_keys = (
            entries.groupBy("key").count().filter(f"count > {_HOT_KEY_THRESHOLD}")
        )
        hot_keys = stage(hot_keys, "crowded")
        probe_radius = 0
        if not hot_keys.isEmpty():
            flagged_entries = stage(
                balanced_join(entries, hot_keys, ["key"], "left"), "marked-buckets"
            )
            hot_entries = flagged_entries.filter("count IS NOT NULL")
            probe_radius = hot_entries.selectExpr("max(length + allowed)").first()[0]
            cold_entries = flagged_entries.filter("count IS NULL").drop("count")
            rare_entries = _build_rare_ngram_entries(
                _build_ngram_entries(items, max_edit_ratio, (1, 2)), hot_entries
            )
            entries = stage(cold_entries.unionByName(rare_entries), "split-buckets")

        key_tables = (
            _build_ngram_entries(items, max_edit_ratio, FILTER_SPANS),
            entries,
            hot_keys,
        )
        prober = ProbeKeyGenerator(
            size_classes,
            *(_build_key_filter(keys, filter_bytes) for keys in key_tables),
            probe_radius,
        )
        return cls(
            items,
            stage(ids.drop("words").distinct(), "ids"),
            entries,
            prober,
            max_edit_ratio,
        )

    def measured_bytes(self) -> int:
        """Return the total in-memory size of the three tables in bytes."""
        tables = self.items, self.ids, self.entries
        return sum(table.select(total_bytes(table)).first()[0] for table in tables)


def _tokenize_items(texts: pa.Array) -> pa.Array:
    items = Sequences.of(texts)
    row_indices, _, lengths = split_into_windows(items.lengths)
    class_ids = list_array(
        np.searchsorted(row_indices, np.arange(len(texts) + 1)),
        assign_size_classes(lengths),
    )
    return struct_array(
        {"words": pack_values(items.words, items.bounds), "sizes": class_ids}
    )


def _entries(
    items: pa.RecordBatch,
    max_edit_ratio: float,
    row_indices: np.ndarray,
    offsets: np.ndarray,
    keys: np.ndarray,
) -> dict[str, np.ndarray]:
    lengths = np.diff(unpack_values(items["words"], np.uint64)[1])[row_indices]
    columns = {
        "key": keys.view(np.int64),
        "item": items["item"].to_numpy()[row_indices],
        "offset": offsets,
    }
    return columns | {
        "length": lengths,
        "allowed": allowed_edits(lengths, max_edit_ratio),
    }


def _build_window_entries(
    items: DataFrame, size_classes: list[SizeClass], max_edit_ratio: float
) -> DataFrame:
    def hash_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sequences = Sequences(*unpack_values(batch["words"], np.uint64))
            row_indices, starts, lengths = split_into_windows(sequences.lengths)
            for size_class in size_classes:
                in_class = assign_size_classes(lengths) == size_class.number
                for block in size_class.keys(
                    sequences, row_indices[in_class], starts[in_class]
                ):
                    yield pa.record_batch(_entries(batch, max_edit_ratio, *block))

    return items.mapInArrow(hash_windows, _ENTRY_SCHEMA)


def _build_ngram_entries(
    items: DataFrame, max_edit_ratio: float, spans: tuple[int, ...]
) -> DataFrame:
    """Build one entry per word n-gram of each length in `spans`, storing the length as `span`."""

    def hash_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sequences = Sequences(*unpack_values(batch["words"], np.uint64))
            row_indices = offsets_to_group_ids(sequences.bounds)
            offsets = np.arange(len(row_indices)) - sequences.bounds[row_indices]
            for span in spans:
                entries = _entries(
                    batch, max_edit_ratio, row_indices, offsets, sequences.grams(span)
                )
                yield pa.record_batch(
                    entries | {"span": np.full(len(row_indices), span)}
                )

    return items.mapInArrow(hash_ngrams, f"{_ENTRY_SCHEMA}, span long").filter(
        "offset + span <= length"
    )


def _build_rare_ngram_entries(ngrams: DataFrame, hot_entries: DataFrame) -> DataFrame:
    """Index each hot-bucket item by its rarest disjoint bigrams, or unigrams if those are rarer."""
    candidates = ngrams.filter("offset % span = 0").join(
        hot_entries.select("item"), "item", "left_semi"
    )
    with_counts = balanced_join(
        stage(candidates, "grams"), ngrams.groupBy("key").count(), ["key"]
    )
    item_span_window = Window.partitionBy("item", "span")
    ranked = with_counts.withColumn(
        "rank", F.row_number().over(item_span_window.orderBy("count", "offset"))
    )
    cost = F.struct(F.sum("count").over(item_span_window), -F.col("span"))
    rarest = ranked.filter("rank <= allowed + 1 AND length div span > allowed")
    min_cost = F.min("cost").over(Window.partitionBy("item"))
    selected = (
        rarest.withColumn("cost", cost)
        .withColumn("least", min_cost)
        .filter("cost = least")
    )
    # If an n-gram repeats within an item, one entry covers all its offsets in the same band.
    band = F.expr("offset div (allowed + 1) AS band")
    by_band = selected.groupBy("key", "item", "length", "allowed", band)
    return by_band.agg(F.min("offset").alias("offset")).drop("band")


def _build_key_filter(keys: DataFrame, max_bytes: int) -> KeyFilter:
    target_slot_bits = (keys.count() * _FILTER_BITS_PER_KEY).bit_length()
    slot_bits = max(6, min(target_slot_bits, (8 * max_bytes).bit_length() - 1))
    slots = keys.select(F.shiftrightunsigned("key", 64 - slot_bits).alias("slot"))
    bitmask = F.expr("bit_or(shiftleft(1L, int(slot % 64))) AS bits")
    nonzero_cells = slots.groupBy(F.expr("slot div 64 AS cell")).agg(bitmask).toArrow()
    bitmap = np.zeros(1 << slot_bits - 6, np.int64)
    bitmap[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    return KeyFilter(bitmap)
