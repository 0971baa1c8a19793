"""Select each text's rarest shingles, at least one of which any similar text must share.

This is the prefix filter (Bayardo, Ma and Srikant, 2007): under any global ordering of shingles,
two sets whose overlap is at least `percent` of each share a shingle within the first
`100 - percent` percent of both. Rare shingles sort first, so boilerplate generates no candidate
pairs, and a text with enough unique shingles needs no comparisons.

Every shingle of every text is counted without exploding to one row per shingle. Each block of texts
sends its distinct shingles as packed arrays to shards partitioned by hash range, which return the
shared ones. A shingle that occurs in every text thus costs one entry per block. Shingles are
counted by a fingerprint of their leading hash bits (the `marks` column). Collisions overestimate
frequency but never cause a missed match.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.llm.kernels.arrays import (
    lengths_to_offsets,
    find_run_offsets,
    list_array,
    offsets_to_group_ids,
    concat_ranges,
)
from storepulse.llm.kernels.shingle_sets import shingle_sets
from storepulse.llm.kernels.strings import pack_values, chunk_texts, unpack_values
from storepulse.llm.tasks import (
    BATCH_BYTES,
    block_number,
    map_shards,
    prepare_session,
    text_digest,
    sanitize_text,
)
from storepulse.operators.skew import get_target_partitions

# An entry packs a fingerprint into the high bits and its text's block index into the low bits.
_OWNER_BITS = 16
_KEY_BITS = 32
_BLOCK_BYTES = BATCH_BYTES * 3 // 2
_TEXT_BYTES_PER_SHARD = 16 << 20

# Block metadata: text `digests`, set `sizes`, and all `entries` except each fingerprint's first.
_BLOCK_TEXTS_SCHEMA = "digests array<binary>, sizes binary, entries binary"
_SHINGLE_COUNTS_SCHEMA = "keys binary, counts binary, holders binary"


def select_rarest_shingles(
    docs: DataFrame, text_bytes: int, shingle_words: int, percent: int
) -> DataFrame:
    """Return each distinct text's `digest`, set `size` and prefix fingerprints (`marks`)."""
    prepare_session(docs.sparkSession)
    num_shards = max(
        get_target_partitions(docs.sparkSession), text_bytes // _TEXT_BYTES_PER_SHARD
    )
    counter = _ShingleCounter(shingle_words, percent, num_shards.bit_length())
    # Sorting keeps blocks deterministic across task retries and makes duplicates adjacent.
    texts = docs.select(
        text_digest(), sanitize_text().alias("text")
    ).sortWithinPartitions("digest")
    texts = texts.withColumn("row", F.monotonically_increasing_id())
    partial_counts = texts.mapInArrow(
        counter.tally,
        f"shard long, block long, {_SHINGLE_COUNTS_SCHEMA}, {_BLOCK_TEXTS_SCHEMA}",
    )
    frequencies = map_shards(
        partial_counts,
        counter.reply,
        f"shard long, commonness binary, {_BLOCK_TEXTS_SCHEMA}",
    )
    prefixes = map_shards(
        frequencies, counter.choose, "digest binary, size long, marks array<long>"
    )
    return prefixes.dropDuplicates(["digest"])


@dataclass(frozen=True)
class _ShingleCounter:
    width: int
    percent: int
    shard_bits: int

    @property
    def _bits_within_shard(self) -> int:
        return min(_KEY_BITS, 64 - _OWNER_BITS - self.shard_bits)

    def tally(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digest_codes = batch["digest"].dictionary_encode().indices.to_numpy()
            distinct = batch.take(find_run_offsets(digest_codes)[:-1])
            for texts in chunk_texts(distinct["text"], _BLOCK_BYTES):
                block = distinct[: len(texts)]
                distinct = distinct[len(texts) :]
                yield from self._tally_block(block)

    def _tally_block(self, block: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        sets = [shingle_sets(texts, self.width) for texts in chunk_texts(block["text"])]
        sizes = np.concatenate([np.diff(offsets) for _, offsets in sets])
        fingerprints = np.concatenate([shingles for shingles, _ in sets])
        fingerprints >>= 64 - self.shard_bits - self._bits_within_shard
        entries = np.sort(
            fingerprints << _OWNER_BITS
            | offsets_to_group_ids(lengths_to_offsets(sizes)).view(np.uint64)
        )

        run_offsets = find_run_offsets(entries >> _OWNER_BITS)
        first_entries = entries[run_offsets[:-1]]
        shards = (first_entries >> _OWNER_BITS + self._bits_within_shard).view(np.int64)
        shard_offsets = find_run_offsets(shards)
        block_id = block_number(block["row"][0].as_py())
        partial_counts = {
            "shard": shards[shard_offsets[:-1]],
            "block": np.full(len(shard_offsets) - 1, block_id),
            "keys": pack_values(
                (first_entries >> _OWNER_BITS).astype(np.uint32), shard_offsets
            ),
            "counts": pack_values(
                np.minimum(np.diff(run_offsets), 0xFFFF).astype(np.uint16),
                shard_offsets,
            ),
            "holders": pack_values(first_entries.astype(np.uint16), shard_offsets),
        }
        metadata = {
            "shard": [~block_id],
            "block": [block_id],
            "digests": list_array([0, len(block)], block["digest"].cast(pa.binary())),
            "sizes": pack_values(sizes),
            "entries": pack_values(np.delete(entries, run_offsets[:-1])),
        }
        combined = pa.concat_tables(
            map(pa.table, (partial_counts, metadata)), promote_options="default"
        )
        return combined.to_batches()

    def reply(self, partial_counts: pa.Table) -> Iterator[pa.RecordBatch]:
        """Return each block's shared fingerprints and log frequencies. Metadata passes through."""
        shard = partial_counts["shard"][0].as_py()
        log_frequencies = pa.nulls(len(partial_counts), pa.binary())
        columns = {
            name: partial_counts[name] for name in ("digests", "sizes", "entries")
        }
        if shard >= 0:
            keys, offsets = unpack_values(partial_counts["keys"], np.uint32)
            order = np.sort(
                keys.astype(np.uint64) << 32 | np.arange(len(keys), dtype=np.uint64)
            )
            run_offsets = find_run_offsets(order >> 32)
            order = order.astype(np.uint32)
            sums = np.diff(
                lengths_to_offsets(
                    unpack_values(partial_counts["counts"], np.uint16)[0][order]
                )[run_offsets]
            )
            totals = np.empty(len(keys), np.int64)
            totals[order] = np.repeat(sums, np.diff(run_offsets))

            shared_idx = np.flatnonzero(totals > 1)
            fingerprints = (
                keys[shared_idx].astype(np.uint64) | shard << self._bits_within_shard
            )
            text_idx = unpack_values(partial_counts["holders"], np.uint16)[0][
                shared_idx
            ]
            block_offsets = np.searchsorted(shared_idx, offsets)
            columns["entries"] = pack_values(
                fingerprints << _OWNER_BITS | text_idx, block_offsets
            )
            log_frequencies = pack_values(
                (4 * np.log2(totals[shared_idx])).astype(np.uint8), block_offsets
            )
        return pa.table(
            {"shard": partial_counts["block"], "commonness": log_frequencies} | columns
        ).to_batches()

    def choose(self, frequencies: pa.Table) -> Iterator[pa.RecordBatch]:
        """Select the shared fingerprints in the rarest-first prefix of each text in a block."""
        metadata = frequencies.filter(frequencies["commonness"].is_null())
        frequencies = frequencies.filter(frequencies["commonness"].is_valid())
        sizes = unpack_values(metadata["sizes"], np.int64)[0]
        first_entries = unpack_values(frequencies["entries"], np.uint64)[0]
        entries = np.concatenate(
            [first_entries, unpack_values(metadata["entries"], np.uint64)[0]]
        )

        num_shared = np.bincount(entries.astype(np.uint16), minlength=len(sizes))
        min_overlap = -(-sizes * self.percent // 100)
        num_selected = np.clip(num_shared - min_overlap + 1, 0, num_shared)
        entries = np.sort(entries[num_selected[entries.astype(np.uint16)] > 0])
        order = np.argsort(first_entries)
        fingerprint_idx = order[
            np.searchsorted(first_entries[order], entries, "right") - 1
        ]
        log_frequencies = unpack_values(frequencies["commonness"], np.uint8)[0][
            fingerprint_idx
        ]
        entries = entries[np.lexsort((log_frequencies, entries.astype(np.uint16)))]
        fingerprints = (
            entries[
                concat_ranges(
                    lengths_to_offsets(num_shared * (num_selected > 0))[:-1],
                    num_selected,
                )
            ]
            >> _OWNER_BITS
        )
        yield pa.record_batch(
            {
                "digest": metadata["digests"][0].values,
                "size": sizes,
                "marks": list_array(
                    lengths_to_offsets(num_selected), fingerprints.view(np.int64)
                ),
            }
        )
