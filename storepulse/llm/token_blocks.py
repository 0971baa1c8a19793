"""Tokenize texts into size-bounded blocks, each with its own dictionary encoding.

Tokens are words split on ASCII whitespace with A to Z lowercased, plus an end-of-text token. The
vocabulary is hash-partitioned into shards, and each block assigns token ids in shard order. A block
and a shard therefore exchange a single packed row that lists each distinct word once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.llm.kernels.arrays import (
    lengths_to_offsets,
    find_run_offsets,
    list_array,
)
from storepulse.llm.kernels.strings import (
    pack_values,
    chunk_texts,
    split_words,
    word_digests,
)
from storepulse.llm.tasks import prepare_session, sanitize_text
from storepulse.operators.skew import get_target_partitions
from storepulse.storage.scratch import stage_bucketed

# Words are never empty, so the empty string is safe to use as the end-of-text token.
END = ""

_TEXT_SCHEMA = "doc_id long, n_tokens long, symbols binary"
_WORD_LIST_SCHEMA = "shard long, words string, counts binary"
_BLOCK_SCHEMA = f"block long, {_TEXT_SCHEMA}, {_WORD_LIST_SCHEMA}"
# Splitting into words copies the text several times, so use small chunks.
_SPLIT_BYTES = 2 << 20


@dataclass(frozen=True)
class TokenBlocks:
    """Two views of one staged table, bucketed so that grouping by `block` needs no shuffle.

    `texts` contains each row's `doc_id`, `n_tokens` and packed token ids (`symbols`). `word_lists`
    contains the space-separated `words` and their packed `counts` for each block and `shard`.
    """

    texts: DataFrame
    word_lists: DataFrame

    @classmethod
    def of(cls, docs: DataFrame, num_shards: int, block_tokens: int) -> TokenBlocks:
        """Tokenize every text in full, flushing each block once it reaches `block_tokens`."""
        prepare_session(docs.sparkSession)

        def encode_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            block, num_tokens = [], 0
            for batch in batches:
                for texts in chunk_texts(
                    batch["text"], min(_SPLIT_BYTES, block_tokens)
                ):
                    words, offsets = split_words(pc.ascii_lower(texts))
                    keys = batch.select(["row", "doc_id"]).take(np.arange(len(texts)))
                    block.append((keys, words, np.diff(offsets)))
                    batch = batch[len(texts) :]
                    num_tokens = num_tokens + len(words) + len(texts)
                    if num_tokens >= block_tokens:
                        yield from _build_block_rows(block, num_shards)
                        block, num_tokens = [], 0
            if block:
                yield from _build_block_rows(block, num_shards)

        row_id = F.monotonically_increasing_id().alias("row")
        rows = docs.select(
            row_id, F.col("doc_id").cast("long"), sanitize_text().alias("text")
        )
        num_buckets = get_target_partitions(docs.sparkSession)
        rows = stage_bucketed(
            rows.mapInArrow(encode_blocks, _BLOCK_SCHEMA),
            "blocks",
            "block",
            num_buckets,
        )
        return cls(
            rows.filter("shard IS NULL").select(
                "block", "doc_id", "n_tokens", "symbols"
            ),
            rows.filter("shard IS NOT NULL").select(
                "shard", "block", "words", "counts"
            ),
        )


def flatten_word_lists(lists: pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """Split space-separated word lists into a flat word array and per-list offsets."""
    split = pc.split_pattern(lists.combine_chunks(), " ")
    return split.flatten(), split.offsets.to_numpy().astype(np.int64)


def word_lists(words: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Join words into space-separated lists. The inverse of `flatten_word_lists`."""
    return pc.binary_join(list_array(offsets, words.cast(pa.string())), " ")


def _build_block_rows(block: list[tuple], num_shards: int) -> list[pa.RecordBatch]:
    keys, words, lengths = zip(*block)
    keys = pa.Table.from_batches(keys)
    lengths = np.concatenate(lengths)
    encoded = pa.chunked_array(
        [pa.array([END], words[0].type), *words]
    ).dictionary_encode()
    indices = np.concatenate([chunk.indices.to_numpy() for chunk in encoded.chunks])[1:]
    indices = np.insert(indices, np.cumsum(lengths), 0)
    vocabulary = encoded.chunks[-1].dictionary

    shard_ids = (word_digests(vocabulary) % num_shards).astype(np.int64)
    order = np.argsort(shard_ids, kind="stable")
    symbols = np.empty(len(order), np.uint32)
    shard_offsets = find_run_offsets(shard_ids[order])
    symbols[order] = np.arange(len(order))
    text_columns = {
        "doc_id": keys["doc_id"],
        "n_tokens": lengths + 1,
        "symbols": pack_values(symbols[indices], lengths_to_offsets(lengths + 1)),
    }
    word_list_columns = {
        "shard": shard_ids[order[shard_offsets[:-1]]],
        "words": word_lists(vocabulary.take(order), shard_offsets),
        "counts": pack_values(
            np.bincount(indices)[order].astype(np.uint32), shard_offsets
        ),
    }
    rows = pa.concat_tables(
        map(pa.table, (text_columns, word_list_columns)), promote_options="default"
    )
    return rows.add_column(0, "block", pa.repeat(keys["row"][0], len(rows))).to_batches(
        1_000
    )
