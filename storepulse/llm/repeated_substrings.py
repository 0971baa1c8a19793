"""Exact substring deduplication: remove long word sequences that occur in an earlier document.

Querying every shard's index with every document would take quadratic time, so sharding is
content-based. Texts are split into overlapping passages and partitioned by anchor, which
guarantees that identical windows land in the same shard (see `kernels.passages`).

1. Extract passages, keeping only their anchors, digests and positions. Drop passages whose anchor
   occurs in no other document, since they cannot contain a duplicate.
2. Deduplicate identical passages into one index entry. Anchors that still have too many entries
   are split again into single windows, which are distributed across all shards.
3. Fetch the text of each entry. Each shard builds an FM-index of its entries and queries it with
   them to compute matching statistics against documents with smaller ids.
4. Join the spans that meet the threshold back to every document that contains the passage.

Full texts are shuffled once, by document, and both joins that need them reuse that shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.llm.kernels.arrays import (
    lengths_to_offsets,
    list_array,
    offsets_to_group_ids,
    concat_ranges,
    runs,
    struct_array,
)
from storepulse.llm.kernels.passages import (
    ANCHOR_SLOTS,
    PASSAGE_FIELDS,
    SPAN_TYPE,
    PassageExtractor,
    search_shard,
)
from storepulse.llm.kernels.strings import CHUNK_BYTES, strings_to_bytes, split_words
from storepulse.llm.rows import ROW_KEY, row_key
from storepulse.llm.tasks import map_texts, sanitize_text
from storepulse.operators.skew import balanced_join
from storepulse.storage.scratch import stage

_DIGEST_COLUMNS = ["high", "low"]
_INDEX_COLUMNS = ["anchor", *_DIGEST_COLUMNS, "last_holder"]
_RESULT_SCHEMA = f"doc_id long, n_words long, n_removed long, removed array<{SPAN_TYPE}>, text string"


def remove_repeated_substrings(
    docs: DataFrame, window: int = 50, shard_words: int = 400_000
) -> DataFrame:
    """Remove every sequence of `window` words that also occurs in a document with a smaller id.

    Returns `doc_id`, `n_words`, `n_removed`, the `removed` word spans, and `text`, the remaining
    words joined by spaces. Words are split on ASCII whitespace and compared exactly. Matches are
    found in the original input, not the deduplicated text. `shard_words` limits the size of each
    index and does not affect the result.

    Null and empty texts have no words, and long texts are not truncated. Rows with the same id,
    including duplicate rows, are not deduplicated against each other, and each produces an output
    row. Rows with a null id neither have words removed nor cause removals. Other columns are
    ignored, and empty input produces empty output.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    docs = docs.select(
        *row_key(), F.col("doc_id").cast("long"), sanitize_text().alias("text")
    )
    passages, entries = _find_shared_passages(docs, PassageExtractor(window))

    slot = F.pmod("anchor", ANCHOR_SLOTS).alias("slot")
    anchor_sizes = entries.groupBy("anchor").agg(F.sum("words").alias("words"))
    hot_slots = (
        anchor_sizes.filter(F.col("words") > shard_words // 2)
        .select(slot)
        .distinct()
        .toArrow()
    )
    if len(hot_slots):
        hot_slots_df = F.broadcast(docs.sparkSession.createDataFrame(hot_slots))
        single_windows = _find_shared_passages(
            docs, PassageExtractor(window, hot_slots["slot"].to_numpy())
        )
        passages, entries = (
            df.join(
                hot_slots_df, slot == hot_slots_df["slot"], "left_anti"
            ).unionByName(windows_df)
            for df, windows_df in zip((passages, entries), single_windows)
        )

    entry_matches = _search(docs, entries, window, shard_words)
    passage_matches = balanced_join(passages, entry_matches, _DIGEST_COLUMNS)
    spans = passage_matches.selectExpr(
        *ROW_KEY,
        "first",
        "explode(if(id_key = first_holder, first_spans, later_spans)) AS span",
    )
    absolute_span = F.expr(
        "struct(first + span.first AS first, first + span.end AS end)"
    )
    spans_by_row = spans.groupBy(*ROW_KEY).agg(
        F.collect_set(absolute_span).alias("spans")
    )
    return docs.join(spans_by_row, ROW_KEY, "left").mapInArrow(
        _remove_spans, _RESULT_SCHEMA
    )


def _find_shared_passages(
    docs: DataFrame, extractor: PassageExtractor
) -> tuple[DataFrame, DataFrame]:
    """Return passages whose anchor occurs in multiple documents, and their deduplicated entries."""
    extracted = map_texts(
        docs.sparkSession, extractor, f"array<struct<{PASSAGE_FIELDS}>>"
    )
    passages = stage(
        docs.filter("doc_id IS NOT NULL").select(*ROW_KEY, F.inline(extracted)),
        "passages",
    )
    anchor_stats = passages.groupBy("anchor").agg(
        F.expr("min(id_key) < max(id_key) AS several")
    )
    shared_anchors = anchor_stats.filter("several").select("anchor")
    shared = balanced_join(passages, shared_anchors, ["anchor"], "left_semi")
    shared = stage(shared, "shared-passages")
    entries = shared.groupBy("anchor", *_DIGEST_COLUMNS, "words").agg(
        F.min(F.struct(*ROW_KEY, "first")).alias("place"),
        F.max("id_key").alias("last_holder"),
    )
    return shared, stage(
        entries.select(*_INDEX_COLUMNS, "words", "place.*"), "passage-entries"
    )


def _search(
    docs: DataFrame, entries: DataFrame, window: int, shard_words: int
) -> DataFrame:
    """For each entry, find the spans to remove from its first document and from later ones."""
    total_words = entries.selectExpr("coalesce(sum(words), 0)").first()[0]
    num_shards = max(
        math.ceil(total_words / shard_words),
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    entries_by_row = entries.groupBy(*ROW_KEY).agg(
        F.collect_list(F.struct(*_INDEX_COLUMNS, "first", "words")).alias("wanted")
    )
    # Use the same left join as the final step so that Spark reuses the text shuffle.
    passage_texts = docs.join(entries_by_row, ROW_KEY, "left").mapInArrow(
        _fetch_passages,
        "anchor long, high long, low long, last_holder long, first_holder long, text string",
    )

    def search(shard: pa.Table) -> pa.Table:
        return search_shard(shard, window)

    span_fields = f"first_spans array<{SPAN_TYPE}>, later_spans array<{SPAN_TYPE}>"
    sharded = passage_texts.withColumn(
        "shard", F.pmod(F.xxhash64("anchor"), num_shards)
    ).drop("anchor")
    return sharded.groupBy("shard").applyInArrow(
        search, f"high long, low long, first_holder long, {span_fields}"
    )


def _split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    return (
        batch[row_slice]
        for row_slice in runs(strings_to_bytes(batch["text"])[1], CHUNK_BYTES)
    )


def _join_words(words: pa.Array, offsets: np.ndarray) -> pa.Array:
    return pc.binary_join(list_array(offsets, words.cast(pa.string())), " ")


def _fetch_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        batch = batch.filter(batch["wanted"].is_valid())
        keys = np.column_stack([batch[key].to_numpy() for key in ROW_KEY])
        for rows in _split_batch(
            batch.take(np.unique(keys, axis=0, return_index=True)[1])
        ):
            words, offsets = split_words(rows["text"])
            entries = rows["wanted"].flatten()
            row_idx = offsets_to_group_ids(
                lengths_to_offsets(rows["wanted"].value_lengths().to_numpy())
            )
            starts, lengths = (
                entries.field(name).to_numpy() for name in ("first", "words")
            )
            text = _join_words(
                words.take(concat_ranges(offsets[row_idx] + starts, lengths)),
                lengths_to_offsets(lengths),
            )
            fields = {name: entries.field(name) for name in _INDEX_COLUMNS}
            fields |= {"first_holder": rows["doc_id"].take(row_idx), "text": text}
            yield pa.record_batch(fields)


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in (chunk for batch in batches for chunk in _split_batch(batch)):
        words, offsets = split_words(rows["text"])
        base_offsets = np.repeat(
            offsets[:-1], rows["spans"].value_lengths().fill_null(0).to_numpy()
        )
        start_counts, end_counts = (
            np.bincount(base_offsets + endpoints.to_numpy(), minlength=len(words) + 1)
            for endpoints in rows["spans"].flatten().flatten()
        )
        keep_mask = np.cumsum(start_counts - end_counts)[:-1] == 0
        output_offsets = lengths_to_offsets(keep_mask)[offsets]
        yield pa.record_batch(
            {
                "doc_id": rows["doc_id"],
                "n_words": np.diff(offsets),
                "n_removed": np.diff(offsets - output_offsets),
                "removed": _merge_into_spans(np.flatnonzero(~keep_mask), offsets),
                "text": _join_words(words.filter(keep_mask), output_offsets),
            }
        )


def _merge_into_spans(positions: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Merge consecutive word `positions` into spans within each text."""
    row_idx = np.searchsorted(offsets, positions, "right") - 1
    run_starts = np.flatnonzero(np.diff(positions + row_idx, prepend=-2) != 1)
    starts = (positions[run_starts] - offsets[row_idx[run_starts]]).astype(np.int32)
    ends = starts + np.diff(run_starts, append=len(positions)).astype(np.int32)
    spans = struct_array({"first": starts, "end": ends})
    return list_array(
        np.searchsorted(row_idx[run_starts], np.arange(len(offsets))), spans
    )
