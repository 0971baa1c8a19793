"""Split texts into overlapping passages so that identical windows get the same anchor.

A window's anchor is its minimizer (Roberts et al., 2004): the minimum hash of its word n-grams.
Adjacent windows usually share an anchor, and a run of such windows forms a passage. Every window
of a text belongs to exactly one passage.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_128_digest

from storepulse.llm.kernels.arrays import (
    lengths_to_offsets,
    list_array,
    mix,
    offsets_to_group_ids,
    concat_ranges,
    struct_array,
)
from storepulse.llm.kernels.fm_index import FmIndex
from storepulse.llm.kernels.strings import strings_to_bytes, hash_words, split_words

PASSAGE_FIELDS = "anchor:long,high:long,low:long,first:int,words:int"
SPAN_TYPE = "struct<first:int,end:int>"

# Skewed anchors are tracked by their low bits to bound the number of entries.
ANCHOR_SLOTS = 1 << 22


@dataclass(frozen=True)
class PassageExtractor:
    """Extracts all passages or, if `crowded` is set, individual windows in those anchor slots."""

    window: int
    crowded: np.ndarray | None = None

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        """Return each passage's anchor, 128-bit digest (two halves), word offset and word count."""
        words, offsets = split_words(texts)
        window_counts = np.maximum(np.diff(offsets) - self.window + 1, 0)
        starts = concat_ranges(offsets[:-1], window_counts)
        anchors = self._minimizers(hash_words(words))[starts]
        if self.crowded is None:
            selected = self._run_starts(
                starts,
                anchors,
                lengths_to_offsets(window_counts)[:-1][window_counts > 0],
            )
            lengths = np.diff(selected, append=len(starts)) + self.window - 1
        else:
            selected = np.flatnonzero(np.isin(anchors % ANCHOR_SLOTS, self.crowded))
            lengths = np.full(len(selected), self.window)
        starts = starts[selected]
        digest_high, digest_low = _hash_spans(words, starts, lengths)
        passage_offsets = np.searchsorted(starts, offsets)
        fields = {
            "anchor": anchors[selected] if self.crowded is None else digest_low,
            "high": digest_high,
            "low": digest_low,
            "first": (starts - offsets[offsets_to_group_ids(passage_offsets)]).astype(
                np.int32
            ),
            "words": lengths.astype(np.int32),
        }
        return list_array(passage_offsets, struct_array(fields))

    def _minimizers(self, hashes: np.ndarray) -> np.ndarray:
        ngram_size = max(1, self.window // 3)
        ngram_hashes = _sliding_reduce(hashes, ngram_size, mix)
        return _sliding_reduce(
            ngram_hashes, self.window - ngram_size + 1, np.minimum
        ).view(np.int64)

    def _run_starts(
        self, starts: np.ndarray, anchors: np.ndarray, texts: np.ndarray
    ) -> np.ndarray:
        is_run_start = np.ones(len(starts), bool)
        is_run_start[1:] = anchors[1:] != anchors[:-1]
        is_run_start[texts] = True
        # Also split long runs, since a text that repeats one phrase has the same anchor throughout.
        offset_in_run = starts - np.maximum.accumulate(starts * is_run_start)
        return np.flatnonzero(offset_in_run % self.window == 0)


def _sliding_reduce(values: np.ndarray, width: int, combine) -> np.ndarray:
    """Reduce each sliding window of `width` values by repeatedly doubling the covered width."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered = covered + step
    return values


def _hash_spans(words: pa.Array, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    data, byte_offsets = strings_to_bytes(
        pc.binary_join_element_wise(words.cast(pa.string()), "", " ")
    )
    spans = zip(byte_offsets[starts].tolist(), byte_offsets[starts + lengths].tolist())
    view = memoryview(data)
    digests = b"".join([xxh3_128_digest(view[start:end]) for start, end in spans])
    return np.frombuffer(digests, "<i8").reshape(-1, 2).T


def search_shard(passages: pa.Table, window: int) -> pa.Table:
    """Find duplicate spans in a shard by indexing passages by `first_holder` and querying each one.

    Each passage is queried for the first document that contains it, and once more for all later
    documents if `last_holder` differs. The results are `first_spans` and `later_spans`: spans of
    at least `window` words that also occur in an earlier document, as word offsets from the start
    of the passage.
    """
    words, offsets = split_words(passages["text"].combine_chunks())
    word_ids = words.dictionary_encode().indices.to_numpy() + 1
    doc_ids = np.array(
        [passages[name].to_numpy() for name in ("first_holder", "last_holder")]
    )
    owners, later_owners = np.searchsorted(np.unique(doc_ids[0]), doc_ids)
    index = FmIndex(word_ids, offsets, owners)

    num_passages = len(passages)
    query_ids = np.flatnonzero(
        np.append(np.ones(num_passages, bool), doc_ids[0] < doc_ids[1])
    )
    lengths = np.diff(offsets)[query_ids % num_passages]
    query_words = word_ids[concat_ranges(offsets[query_ids % num_passages], lengths)]
    query_offsets = lengths_to_offsets(lengths)
    query_owners = np.append(owners, later_owners)[query_ids]
    match_lengths = index.matching_statistics(query_words, query_offsets, query_owners)

    # Drop matches that are fully contained in the match starting at the previous word.
    positions = np.flatnonzero(
        (match_lengths >= window) & (match_lengths >= np.append(0, match_lengths[:-1]))
    )
    query_idx = np.searchsorted(query_offsets, positions, "right") - 1
    span_starts = (positions - query_offsets[query_idx]).astype(np.int32)
    spans = list_array(
        np.searchsorted(query_ids[query_idx], np.arange(2 * num_passages + 1)),
        struct_array(
            {"first": span_starts, "end": span_starts + match_lengths[positions]}
        ),
    )
    result = passages.select(["high", "low", "first_holder"])
    return result.append_column("first_spans", spans[:num_passages]).append_column(
        "later_spans", pa.concat_arrays([spans[num_passages:]])
    )
