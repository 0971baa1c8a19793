"""A hidden Markov language model trained on a full corpus with Baum-Welch.

Every training word has its own emission probability in each state. Emissions are stored in a table
that is sharded by word and never collected or broadcast. In each iteration, every block of texts
receives the emissions for its distinct words, runs forward-backward, and returns expected counts,
which are aggregated per shard. The blocks stay where they are stored, and only the start and
transition counts reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.llm.kernels.arrays import flatten_lists, list_array, mix
from storepulse.llm.kernels.emissions import SMOOTHING, ChainParameters, decode, encode
from storepulse.llm.kernels.hidden_markov import HiddenMarkov
from storepulse.llm.kernels.strings import (
    pack_values,
    split_words,
    unpack_values,
    word_digests,
    lookup_word_ids,
)
from storepulse.llm.tasks import bounded_sample, map_shards, map_texts
from storepulse.llm.token_blocks import TokenBlocks, flatten_word_lists, word_lists
from storepulse.operators.skew import get_target_partitions, union_all
from storepulse.storage.scratch import releasing_shuffles, stage

_TEXT_BYTES_PER_SHARD = 32 << 20
_SEED_WORDS = 2_000
_AGGREGATION_TASKS = 64

# `sums` is a flattened matrix with one column per state. Its rows hold the state masses, the log
# likelihood (in the first column), the start counts, and the transition counts.
_MASSES, _LIKELIHOOD, _START, _TRANSITION = range(4)
_SHARD_SCHEMA = "shard long, counts binary, shares binary, sums array<double>"
_RESPONSE_SCHEMA = "block long, shard long, places binary, counts binary, shares binary"
_SCORE_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. `history` is the training log10 likelihood before each iteration.

    `table` has one row per vocabulary shard, with its `words`, `counts` and `shares`.
    """

    table: DataFrame
    shards: int
    block_tokens: int
    chain: ChainParameters
    train_tokens: int
    distinct_tokens: int
    history: tuple[float, ...]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        states: int = 16,
        iterations: int = 4,
        block_tokens: int = 5_000_000,
    ) -> LanguageModel:
        """Train on each row's full `text`. Nulls count as empty, and rows are not deduplicated.

        Each state is initialized with a bias towards the most frequent words of one sampled text.
        `block_tokens` bounds per-task memory and affects the model only through the rounding of
        per-block counts.
        """
        spark = docs.sparkSession
        docs = docs.select(F.lit(None).alias("doc_id"), "text")
        text_bytes = docs.selectExpr("coalesce(sum(octet_length(text)), 0)").first()[0]
        num_shards = max(
            get_target_partitions(spark), text_bytes // _TEXT_BYTES_PER_SHARD
        )
        blocks = TokenBlocks.of(docs, num_shards, block_tokens)
        total_tokens = blocks.texts.selectExpr("coalesce(sum(n_tokens), 0)").first()[0]

        init_shard = partial(
            _init_vocabulary_shard,
            seeds=_sample_seed_distributions(docs, states),
            states=states,
            total=total_tokens,
        )
        schema = f"{_SHARD_SCHEMA}, words string, size long, block long, places binary"
        with releasing_shuffles(spark):
            initial_df = stage(
                map_shards(blocks.word_lists, init_shard, schema), "vocabulary"
            )
            emissions_df = vocabulary_df = initial_df.filter("block IS NULL")
            requests_df = initial_df.filter("block IS NOT NULL").select(
                "shard", "block", "places"
            )
            chain, history = (
                ChainParameters.initial(
                    _collect_shard_stats(emissions_df, states)[_MASSES]
                ),
                [],
            )
            for _ in range(iterations if total_tokens else 0):
                emissions_df = stage(
                    _run_em_iteration(emissions_df, requests_df, blocks.texts, chain),
                    "emissions",
                )
                stats = _collect_shard_stats(emissions_df, states)
                chain = chain.maximised(
                    stats[_START], stats[_TRANSITION:], stats[_MASSES]
                )
                history.append(float(stats[_LIKELIHOOD, 0]))

        distinct_tokens = vocabulary_df.selectExpr("coalesce(sum(size), 0)").first()[0]
        words_df = vocabulary_df.select("shard", "words")
        emissions_df = emissions_df.select("shard", "counts", "shares").join(
            words_df.hint("merge"), "shard"
        )
        return cls(
            emissions_df,
            num_shards,
            block_tokens,
            chain,
            total_tokens,
            distinct_tokens,
            tuple(history),
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_tokens`, `n_known` and two log10 probabilities for each full text.

        `score` comes from this model and `base_score` from a unigram model with add-0.5 smoothing.
        All state paths are summed, so no tie-breaking is needed. A null or empty text consists of
        just the end token. Scaling prevents underflow at any text length.

        Each input row produces one output row regardless of its id, including duplicates. Other
        columns are ignored, and empty input gives empty output. A model trained on no texts treats
        every token as out of vocabulary.
        """
        blocks = TokenBlocks.of(docs, self.shards, self.block_tokens)
        responses_df = map_shards(
            union_all([self.table, blocks.word_lists]),
            _lookup_by_word,
            _RESPONSE_SCHEMA,
        )
        smoothed_total = self.train_tokens + SMOOTHING * (self.distinct_tokens + 1)
        kernel = partial(_score_block, chain=self.chain, smoothed_total=smoothed_total)
        return _apply_to_blocks(blocks.texts, responses_df, kernel, _SCORE_SCHEMA)

    def emissions(self) -> DataFrame:
        """Return each training `word`, its `count` and per-state `emission`. The end token is ''."""
        chain = self.chain

        def explode_shard(shard: pa.Table) -> Iterator[pa.RecordBatch]:
            counts, shares = _unpack_counts_and_shares(shard)
            emission = chain.over(counts, shares, np.float64).emission
            emission_lists = list_array(
                np.arange(len(counts) + 1) * chain.states, emission.ravel()
            )
            words = flatten_word_lists(shard["words"])[0]
            yield pa.record_batch(
                {"word": words, "count": counts, "emission": emission_lists}
            )

        return map_shards(
            self.table, explode_shard, "word string, count long, emission array<double>"
        )


def _sample_seed_distributions(
    docs: DataFrame, states: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the sorted hashes and relative frequencies of the top words in each sampled text."""
    sample_df = bounded_sample(docs, states, "text")
    rows = sample_df.select(
        map_texts(docs.sparkSession, _most_frequent_words, "array<long>")
    ).collect()
    histograms = (np.reshape(values, (2, -1)) for (values,) in sorted(rows) if values)
    return [
        (digests.view(np.uint64), counts / counts.sum())
        for digests, counts in histograms
    ]


def _most_frequent_words(texts: pa.Array) -> pa.Array:
    words, offsets = split_words(pc.ascii_lower(texts))
    digests, histograms = word_digests(words), []
    for start, end in pairwise(offsets):
        unique_digests, counts = np.unique(digests[start:end], return_counts=True)
        top_indices = np.sort(np.argsort(-counts, kind="stable")[:_SEED_WORDS])
        histograms.append(
            np.append(unique_digests[top_indices].view(np.int64), counts[top_indices])
        )
    return pa.array(histograms, pa.list_(pa.int64()))


def _init_vocabulary_shard(
    lists: pa.Table, seeds: list, states: int, total: int
) -> list[pa.RecordBatch]:
    """Build a shard's vocabulary and initial state shares, plus each block's word indices."""
    block_words, offsets = flatten_word_lists(lists["words"])
    encoded = block_words.dictionary_encode()
    words = encoded.dictionary
    word_ids = encoded.indices.to_numpy()
    counts = np.bincount(word_ids, unpack_values(lists["counts"], np.uint32)[0]).astype(
        np.int64
    )

    digests = word_digests(words)
    noise = 0.9 + 0.2 * (mix(digests[:, None], np.arange(states), 0) / 2.0**64)
    weights = noise * ((counts + SMOOTHING) / total)[:, None]
    for state, (seed_digests, frequencies) in enumerate(seeds):
        indices = np.minimum(
            np.searchsorted(seed_digests, digests), len(seed_digests) - 1
        )
        weights[:, state] += frequencies[indices] * (seed_digests[indices] == digests)

    row = _build_shard_row(
        lists, counts, encode(weights), np.zeros((_TRANSITION + states, states))
    )
    row |= {"words": word_lists(words, [0, len(words)]), "size": [len(words)]}
    requests = {
        "shard": lists["shard"],
        "block": lists["block"],
        "places": pack_values(word_ids, offsets),
    }
    return pa.concat_tables(
        map(pa.table, (row, requests)), promote_options="default"
    ).to_batches()


def _run_em_iteration(
    emissions_df: DataFrame,
    requests_df: DataFrame,
    texts: DataFrame,
    chain: ChainParameters,
) -> DataFrame:
    """Run one Baum-Welch iteration and return the updated emissions table."""
    shards_df = emissions_df.select("shard", "counts", "shares")
    responses_df = map_shards(
        union_all([shards_df, requests_df]), _lookup_by_index, _RESPONSE_SCHEMA
    )
    e_step = partial(_e_step, chain=chain)
    expected_counts_df = _apply_to_blocks(
        texts, responses_df, e_step, f"{_SHARD_SCHEMA}, places binary"
    )
    return map_shards(expected_counts_df, partial(_m_step, chain=chain), _SHARD_SCHEMA)


def _apply_to_blocks(
    texts: DataFrame, replies: DataFrame, kernel: Callable, schema: str
) -> DataFrame:
    def apply_kernel(block_texts: pa.Table, received: pa.Table) -> pa.Table:
        return kernel(block_texts, received.sort_by("shard"))

    blocks = texts.groupBy("block").cogroup(replies.groupBy("block"))
    return blocks.applyInArrow(apply_kernel, schema)


def _lookup_by_index(rows: pa.Table) -> list[pa.RecordBatch]:
    shard = rows.filter(rows["block"].is_null())
    requests = rows.filter(rows["block"].is_valid())
    return _build_responses(
        requests,
        *unpack_values(requests["places"], np.int32),
        *_unpack_counts_and_shares(shard),
    )


def _lookup_by_word(rows: pa.Table) -> list[pa.RecordBatch]:
    """Like `_lookup_by_index`, but keyed by word. Out-of-vocabulary words get a count of 0."""
    shard = rows.filter(rows["block"].is_null())
    requests = rows.filter(rows["block"].is_valid())
    words, offsets = flatten_word_lists(requests["words"])
    counts, shares = _unpack_counts_and_shares(shard)
    word_ids = lookup_word_ids(words, flatten_word_lists(shard["words"])[0])
    return _build_responses(
        requests,
        word_ids,
        offsets,
        np.append(0, counts),
        np.pad(shares, ((1, 0), (0, 0))),
    )


def _build_responses(
    requests: pa.Table,
    word_ids: np.ndarray,
    offsets: np.ndarray,
    counts: np.ndarray,
    shares: np.ndarray,
) -> list[pa.RecordBatch]:
    """Build each block's response: counts for all its words, and shares for those in vocabulary."""
    known_indices = np.flatnonzero(counts[word_ids])
    columns = {name: requests[name] for name in ("block", "shard")}
    columns |= {
        "places": pack_values(word_ids, offsets),
        "counts": pack_values(counts[word_ids], offsets),
    }
    columns["shares"] = pack_values(
        shares[word_ids[known_indices]], np.searchsorted(known_indices, offsets)
    )
    return pa.table(columns).to_batches()


def _e_step(texts: pa.Table, replies: pa.Table, chain: ChainParameters) -> pa.Table:
    """Compute a block's expected counts, with one output row per vocabulary shard it uses."""
    symbols, offsets = unpack_values(texts["symbols"], np.uint32)
    model = chain.over(*_unpack_counts_and_shares(replies), np.float32)
    stats = np.zeros((_TRANSITION + chain.states, chain.states))
    expected_counts = HiddenMarkov(
        stats[_START], stats[_TRANSITION:], np.zeros(model.emission.shape)
    )
    stats[_LIKELIHOOD, 0] = model.add_expected_counts(expected_counts, symbols, offsets)

    shard_offsets = unpack_values(replies["places"], np.int32)[1]
    # Attach the chain statistics to a single row, which varies from block to block.
    stats_row = len(symbols) % len(replies)
    return pa.table(
        {
            "shard": replies["shard"],
            "counts": pack_values(np.bincount(symbols), shard_offsets),
            "shares": pack_values(encode(expected_counts.emission), shard_offsets),
            "sums": list_array(
                (np.arange(len(shard_offsets)) > stats_row) * stats.size, stats.ravel()
            ),
            "places": replies["places"],
        }
    )


def _m_step(received: pa.Table, chain: ChainParameters) -> Iterator[pa.RecordBatch]:
    word_ids = unpack_values(received["places"], np.int32)[0].astype(np.intp)
    occurrences, shares = _unpack_counts_and_shares(received)
    counts_by_state = decode(shares, occurrences, np.float32).T
    expected_counts = np.column_stack(
        [np.bincount(word_ids, column) for column in counts_by_state]
    )
    counts = np.bincount(word_ids, occurrences).astype(np.int64)
    stats = _sum_shard_stats(received, chain.states)
    yield pa.record_batch(
        _build_shard_row(
            received, counts, chain.smoothed_shares(expected_counts), stats
        )
    )


def _score_block(
    texts: pa.Table, replies: pa.Table, chain: ChainParameters, smoothed_total: float
) -> pa.Table:
    symbols, offsets = unpack_values(texts["symbols"], np.uint32)
    counts = unpack_values(replies["counts"], np.int64)[0]
    shares = np.zeros((len(counts), chain.states), np.uint8)
    shares[counts > 0] = unpack_values(replies["shares"], np.uint8)[0].reshape(
        -1, chain.states
    )
    unigram_log_probs = np.log10((counts + SMOOTHING) / smoothed_total)
    return pa.table(
        {
            "doc_id": texts["doc_id"],
            "n_tokens": texts["n_tokens"],
            "n_known": np.add.reduceat(
                (counts > 0)[symbols], offsets[:-1], dtype=np.int64
            ),
            "base_score": np.add.reduceat(unigram_log_probs[symbols], offsets[:-1]),
            "score": chain.over(counts, shares, np.float64).log10_likelihoods(
                symbols, offsets
            ),
        }
    )


def _unpack_counts_and_shares(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    counts = unpack_values(rows["counts"], np.int64)[0]
    shares = unpack_values(rows["shares"], np.uint8)[0]
    return counts, shares.reshape(len(counts), len(shares) // max(len(counts), 1))


def _build_shard_row(
    rows: pa.Table, counts: np.ndarray, shares: np.ndarray, stats: np.ndarray
) -> dict:
    stats[_MASSES] = decode(shares, counts + SMOOTHING).sum(axis=0)
    packed_columns = {"counts": pack_values(counts), "shares": pack_values(shares)}
    return {
        "shard": [rows["shard"][0].as_py()],
        **packed_columns,
        "sums": [stats.ravel()],
    }


def _sum_shard_stats(rows: pa.Table | pa.RecordBatch, states: int) -> np.ndarray:
    return (
        flatten_lists(rows["sums"])[0]
        .reshape(-1, _TRANSITION + states, states)
        .sum(axis=0)
    )


def _collect_shard_stats(emissions_df: DataFrame, states: int) -> np.ndarray:
    """Total `sums` across shards, pre-aggregating in a few tasks before collecting to the driver."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if partial_sums := [_sum_shard_stats(batch, states) for batch in batches]:
            yield pa.record_batch({"sums": [sum(partial_sums).ravel()]})

    stats_df = emissions_df.select("sums").coalesce(_AGGREGATION_TASKS)
    return _sum_shard_stats(
        stats_df.mapInArrow(sum_partition, stats_df.schema).toArrow(), states
    )
