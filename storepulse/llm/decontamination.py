"""Detect exact and near-duplicate copies of benchmark items in a corpus.

Texts and items are tokenized into words, ignoring case and punctuation. Scripts without spaces are
tokenized into characters. The same rule applies to items of any length: a text contains an item if
the edit distance between some span and the item is within a fraction of the item's word count.

Item-sized windows are embedded in Hamming space by CGK random walks and hashed by sampling steps of
the walks. Walks are added until synthetic copies with the maximum allowed edits reach the target
recall. Hash collisions that imply about the same start position are merged into one candidate,
which is verified by exact alignment of the whole item. There are therefore no false positives, and
a verbatim copy is never missed.

If its measured size allows, the index is broadcast and the texts are scanned once with no shuffle.
A larger index is joined on its bucket keys. Regardless of index size, that takes three scans, plus
two more to detect hot keys among the texts if there are too many candidates to broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.llm.benchmark_index import BenchmarkIndex
from storepulse.llm.kernels.arrays import (
    lengths_to_offsets,
    find_run_offsets,
    list_array,
    concat_ranges,
    runs,
    struct_array,
)
from storepulse.llm.kernels.strings import pack_values, unpack_values
from storepulse.llm.kernels.windows import (
    ProbeKeyGenerator,
    Sequences,
    verify_candidates,
)
from storepulse.llm.tasks import map_texts, text_digest, sanitize_text
from storepulse.operators.skew import balanced_join, join_lookup
from storepulse.storage.scratch import stage

_MATCH_COLUMNS = ("item_id", "item_words", "edits", "first_word", "end_word")
_SEARCH_BATCH_BYTES = 4 << 20
_VALUES_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class Benchmark:
    """Benchmark items (`item_id`, `text`) and the thresholds used to match them.

    Every item with a letter or digit is indexed, and duplicate items count once. The index is
    broadcast up to `broadcast_bytes`, and `filter_bytes` caps each of the three prefilters that
    skip lookups that cannot match. Neither limit reduces recall.
    """

    items: DataFrame
    max_edit_share: float = 0.15
    target_recall: float = 0.95
    broadcast_bytes: int = 128 << 20
    filter_bytes: int = 32 << 20

    def __post_init__(self) -> None:
        if not 0 <= self.max_edit_share < 0.5 or not 0 < self.target_recall <= 1:
            raise ValueError(
                "max_edit_share must be in [0, 0.5) and target_recall in (0, 1]"
            )

    @cached_property
    def index(self) -> BenchmarkIndex:
        """The LSH index, built on first use."""
        settings = self.max_edit_share, self.target_recall, self.filter_bytes
        return BenchmarkIndex.build(self.items, *settings)

    def matches(self, docs: DataFrame) -> DataFrame:
        """Return one row for each benchmark item found in each document.

        The columns are `doc_id`, `item_id`, `item_words`, `edits`, `first_word` and `end_word`.
        Of multiple occurrences, the one with the fewest edits is returned, with ties going to the
        earliest. Null and empty texts never match, and long texts are not truncated. Rows are
        evaluated independently, so null ids and duplicate rows are preserved. Other columns are
        ignored. The result is empty if there are no documents or no items.
        """
        if self._scan is not None:
            return docs.select("doc_id", F.inline(self._scan))
        doc_digests = docs.select("doc_id", text_digest())
        return join_lookup(
            doc_digests, _match_by_join(docs, self.index), ["digest"]
        ).select("doc_id", *_MATCH_COLUMNS)

    def clean(self, docs: DataFrame, min_words: int = 1) -> DataFrame:
        """Drop rows that contain an item of at least `min_words` words, keeping all columns.

        Raise `min_words` if the benchmark has answers short enough to occur in uncontaminated text.
        """
        if self._scan is not None:
            return docs.filter(
                ~F.exists(self._scan, lambda match: match.item_words >= min_words)
            )
        contaminated = (
            _match_by_join(docs, self.index)
            .filter(F.col("item_words") >= min_words)
            .select("digest")
        )
        keyed_docs = docs.select(text_digest(), F.struct("*").alias("row"))
        return join_lookup(
            keyed_docs, contaminated.distinct(), ["digest"], "left_anti"
        ).select("row.*")

    @cached_property
    def _scan(self) -> Column | None:
        """A column of each text's matches, or None if the index is too large to broadcast."""
        if self.index.measured_bytes() > self.broadcast_bytes:
            return None
        return_type = (
            f"array<struct<{','.join(f'{name}:long' for name in _MATCH_COLUMNS)}>>"
        )
        kernel = LocalIndex(self.index).matches
        return map_texts(
            self.items.sparkSession, kernel, return_type, _SEARCH_BATCH_BYTES
        )


class LocalIndex:
    """An in-memory copy of the full benchmark index, for use within a task."""

    def __init__(self, index: BenchmarkIndex):
        items, ids = (
            table.toArrow().sort_by("item") for table in (index.items, index.ids)
        )
        entries = index.entries.toArrow().sort_by("key")
        item_keys = items["item"].to_numpy()
        self._prober = index.prober
        self._share = index.share
        self._items = Sequences(*unpack_values(items["words"], np.uint64))
        self._ids = ids["item_id"].combine_chunks()
        self._id_bounds = find_run_offsets(ids["item"].to_numpy())
        self._keys = entries["key"].to_numpy()
        self._filed = np.searchsorted(item_keys, entries["item"].to_numpy())
        self._offsets = entries["offset"].to_numpy()
        self._allowed = entries["allowed"].to_numpy()

    def candidates(self, sequences: Sequences) -> np.ndarray:
        """Return distinct candidates as a 3 x n array of text, item and approximate start."""
        chunks = [np.zeros((3, 0), np.int64)]
        for text_idx, positions, keys in self._prober.probes(sequences):
            bucket_starts = np.searchsorted(self._keys, keys)
            counts = np.searchsorted(self._keys, keys, "right") - bucket_starts
            for batch_slice in runs(lengths_to_offsets(counts), _VALUES_PER_BATCH):
                entry_idx = concat_ranges(
                    bucket_starts[batch_slice], counts[batch_slice]
                )
                starts = (
                    np.repeat(positions[batch_slice], counts[batch_slice])
                    - self._offsets[entry_idx]
                )
                origins = starts - starts % (self._allowed[entry_idx] + 1)
                hits = [
                    np.repeat(text_idx[batch_slice], counts[batch_slice]),
                    self._filed[entry_idx],
                    origins,
                ]
                chunks.append(_deduplicate_columns(np.array(hits), 3))
        return _deduplicate_columns(np.hstack(chunks), 3)

    def matches(self, texts: pa.Array) -> pa.ListArray:
        """For each text, return the best verified match of every item it contains."""
        sequences = Sequences.of(texts)
        text_idx, item_idx, origins = self.candidates(sequences)
        match_idx, *metrics = verify_candidates(
            sequences, text_idx, origins, self._items, item_idx, self._share
        )
        best = _deduplicate_columns(
            np.array([text_idx[match_idx], item_idx[match_idx], *metrics]), 2
        )
        counts = np.diff(self._id_bounds)[best[1]]
        ids = self._ids.take(concat_ranges(self._id_bounds[best[1]], counts))
        text_idx, item_idx, *metrics = np.repeat(best, counts, axis=1)
        fields = dict(
            zip(_MATCH_COLUMNS, (ids, self._items.lengths[item_idx], *metrics))
        )
        return list_array(
            np.searchsorted(text_idx, np.arange(len(texts) + 1)), struct_array(fields)
        )


def _deduplicate_columns(matrix: np.ndarray, key_rows: int) -> np.ndarray:
    """Sort columns lexicographically and keep the first per key (the first `key_rows` rows)."""
    matrix = matrix[:, np.lexsort(matrix[::-1])]
    return matrix[:, np.diff(matrix[:key_rows], prepend=-1).any(axis=0)]


def _match_by_join(docs: DataFrame, index: BenchmarkIndex) -> DataFrame:
    """Join with the stored index to find the matches of each distinct text, keyed by `digest`."""
    kernel = partial(_build_probe_lists, index.prober)
    schema = "array<struct<key:long,place:long>>"
    probes = F.inline(map_texts(docs.sparkSession, kernel, schema, _SEARCH_BATCH_BYTES))
    probes = stage(docs.select(text_digest(), probes), "probes")
    candidates = balanced_join(probes, index.entries, ["key"]).selectExpr(
        "digest",
        "item",
        "place - offset - pmod(place - offset, allowed + 1) AS origin",
        "greatest(origin - 2 * allowed, 0) AS start",
        "origin + length + 3 * allowed AS end",
    )
    candidate_lists = F.collect_list(F.struct("item", "origin", "start", "end")).alias(
        "wanted"
    )
    candidate_lists = candidates.distinct().groupBy("digest").agg(candidate_lists)
    texts = join_lookup(
        docs.select(text_digest(), sanitize_text().alias("text")),
        candidate_lists,
        ["digest"],
    )
    spans = texts.dropDuplicates(["digest"]).mapInArrow(
        _extract_candidate_spans,
        "digest binary, item long, origin long, start long, stretch binary",
    )
    pairs = balanced_join(stage(spans, "stretches"), index.items, ["item"])
    max_edit_share = index.share

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            span_seqs, item_seqs = (
                Sequences(*unpack_values(batch[c], np.uint64))
                for c in ("stretch", "words")
            )
            row_idx = np.arange(len(batch))
            starts = batch["start"].to_numpy()
            origins = batch["origin"].to_numpy() - starts
            match_idx, edits, *span = verify_candidates(
                span_seqs, row_idx, origins, item_seqs, row_idx, max_edit_share
            )
            metrics = dict(
                zip(
                    _MATCH_COLUMNS[1:],
                    (item_seqs.lengths[match_idx], edits, *(span + starts[match_idx])),
                )
            )
            keys = {name: batch[name].take(match_idx) for name in ("digest", "item")}
            yield pa.record_batch(keys | metrics)

    schema = ", ".join(
        ["digest binary", "item long", *(f"{name} long" for name in _MATCH_COLUMNS[1:])]
    )
    verified = pairs.mapInArrow(verify_batches, schema).groupBy("digest", "item")
    best_matches = stage(
        verified.agg(F.min(F.struct(*_MATCH_COLUMNS[1:])).alias("best")), "matches"
    )
    return balanced_join(best_matches, index.ids, ["item"]).select(
        "digest", "item_id", "best.*"
    )


def _build_probe_lists(prober: ProbeKeyGenerator, texts: pa.Array) -> pa.ListArray:
    probes = [
        np.zeros((3, 0), np.int64),
        *map(np.array, prober.probes(Sequences.of(texts))),
    ]
    text_idx, positions, keys = _deduplicate_columns(np.hstack(probes), 3)
    offsets = np.searchsorted(text_idx, np.arange(len(texts) + 1))
    return list_array(offsets, struct_array({"key": keys, "place": positions}))


def _extract_candidate_spans(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Extract the span each candidate's alignment can cover, to avoid joining on full texts."""
    for batch in batches:
        sequences = Sequences.of(batch["text"])
        text_idx = pc.list_parent_indices(batch["wanted"]).to_numpy()
        candidates = pa.RecordBatch.from_struct_array(batch["wanted"].flatten())
        starts = candidates["start"].to_numpy()
        lengths = (
            np.minimum(candidates["end"].to_numpy(), sequences.lengths[text_idx])
            - starts
        )
        for batch_slice in runs(lengths_to_offsets(lengths), _VALUES_PER_BATCH):
            positions = concat_ranges(
                sequences.bounds[text_idx[batch_slice]] + starts[batch_slice],
                lengths[batch_slice],
            )
            columns = {
                name: candidates[name][batch_slice]
                for name in ("item", "origin", "start")
            }
            columns["stretch"] = pack_values(
                sequences.words[positions], lengths_to_offsets(lengths[batch_slice])
            )
            yield pa.record_batch(
                {"digest": batch["digest"].take(text_idx[batch_slice])} | columns
            )
