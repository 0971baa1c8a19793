"""Test forward-backward against a sum over all paths, and the HMM against a unigram baseline."""

import tracemalloc
from itertools import pairwise, product
from zlib import crc32

import numpy as np
import pytest

from storepulse.llm import queries
from storepulse.llm.kernels import hidden_markov
from storepulse.llm.kernels.arrays import lengths_to_offsets
from storepulse.llm.kernels.hidden_markov import HiddenMarkov
from storepulse.llm.language_model import LanguageModel
from tests.llm import by_hand
from tests.llm.made_up import EDGE_CASE_ROWS, make_documents_df, generate_text
from tests.support.compare import read_table, records, to_tuples


def paths(model, sequence):
    """Yield every state path and its joint probability with the sequence."""
    for states in product(range(len(model.start)), repeat=len(sequence)):
        transition_prob = np.prod([model.transition[step] for step in pairwise(states)])
        yield states, model.start[states[0]] * transition_prob * model.emission[
            sequence, states
        ].prod()


@pytest.mark.parametrize("at_a_time", [1, 2, 4, 1_000])
def test_likelihoods_and_counts_equal_sums_over_all_paths(monkeypatch, at_a_time):
    monkeypatch.setattr(hidden_markov, "_SYMBOLS_AT_A_TIME", at_a_time)
    dirichlet = np.random.default_rng(0).dirichlet
    model = HiddenMarkov(
        dirichlet([1] * 3), dirichlet([1] * 3, 3), dirichlet([1] * 4, 3).T
    )
    sequences = [[2], [0, 1, 3, 3, 2], [1, 1], [3, 0, 2], [1, 1]]
    batch = np.concatenate(sequences), lengths_to_offsets([len(s) for s in sequences])

    actual, expected = (
        HiddenMarkov(*map(np.zeros, (3, (3, 3), (4, 3)))) for _ in range(2)
    )
    totals = [sum(prob for _, prob in paths(model, sequence)) for sequence in sequences]
    for sequence, total in zip(sequences, totals):
        for states, prob in paths(model, sequence):
            expected.start[states[0]] += prob / total
            np.add.at(expected.emission, (sequence, states), prob / total)
            for step in pairwise(states):
                expected.transition[step] += prob / total

    assert model.log10_likelihoods(*batch) == pytest.approx(np.log10(totals), rel=1e-12)
    assert model.add_expected_counts(actual, *batch) == pytest.approx(
        np.log10(totals).sum()
    )
    for name in ("start", "transition", "emission"):
        assert getattr(actual, name) == pytest.approx(getattr(expected, name), rel=1e-5)


def test_chunking_long_sequence_preserves_results_and_reduces_peak_memory(monkeypatch):
    rng = np.random.default_rng(0)
    dirichlet = rng.dirichlet
    model = HiddenMarkov(
        dirichlet([1] * 16), dirichlet([1] * 16, 16), dirichlet([1] * 9, 16).T
    )
    batch = rng.integers(9, size=8_000), np.array([0, 8_000])

    def run_with_memory_tracing():
        counts = HiddenMarkov(*map(np.zeros, (16, (16, 16), (9, 16))))
        tracemalloc.start()
        likelihoods = *model.log10_likelihoods(*batch), model.add_expected_counts(
            counts, *batch
        )
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return np.concatenate([likelihoods, *vars(counts).values()], axis=None), peak

    unchunked, unchunked_peak = run_with_memory_tracing()
    monkeypatch.setattr(hidden_markov, "_SYMBOLS_AT_A_TIME", 150)
    chunked, chunked_peak = run_with_memory_tracing()
    assert chunked == pytest.approx(unchunked, rel=1e-6)
    assert chunked_peak < unchunked_peak / 10


def assert_base_scores(scored_rows, rows, scorer):
    def sort_rows(unsorted_rows):
        return sorted(unsorted_rows, key=lambda row: (str(row[0]), row[1:]))

    expected_rows = sort_rows((doc_id, *scorer(text)) for doc_id, text in rows)
    for actual, expected in zip(
        sort_rows(row[:4] for row in scored_rows), expected_rows, strict=True
    ):
        assert actual == (*expected[:3], pytest.approx(expected[3], rel=1e-9))


def make_reference_scorer(model):
    """Return a log10 probability scorer that runs the forward algorithm on the full emission table."""
    emissions = {
        word: np.array(emission) for word, _, emission in to_tuples(model.emissions())
    }
    assert sum(emissions.values()) + model.chain.unknown == pytest.approx(1, abs=1e-9)

    def score(text):
        prior, log_prob = model.chain.start, 0.0
        for token in [*by_hand.lower_words(text), ""]:
            joint = prior * emissions.get(token, model.chain.unknown)
            prior = joint @ model.chain.transition / joint.sum()
            log_prob += np.log10(joint.sum())
        return log_prob

    return score


def test_handles_edge_case_rows_across_blocks(spark):
    model = LanguageModel.fit(
        make_documents_df(spark, EDGE_CASE_ROWS),
        states=2,
        iterations=2,
        block_tokens=100,
    )
    assert model.history[0] < model.history[1]
    rows = [
        *EDGE_CASE_ROWS,
        (20, "AGAIN one unseen"),
        (21, "unseen " * 50 + generate_text(21, 50)),
    ]
    scored_rows = to_tuples(model.score(make_documents_df(spark, rows)))
    assert_base_scores(
        scored_rows,
        rows,
        by_hand.make_unigram_scorer([text for _, text in EDGE_CASE_ROWS]),
    )
    assert all(-np.inf < row[4] < 0 for row in scored_rows)
    expected = map(make_reference_scorer(model), (text for _, text in rows))
    assert sorted(row[4] for row in scored_rows) == pytest.approx(
        sorted(expected), rel=1e-9
    )


def test_distributed_em_iteration_matches_local_iteration(spark):
    rows = [
        (n, " ".join(word[:2] for word in generate_text(n, 80).split()))
        for n in range(40)
    ]
    before, after = (
        LanguageModel.fit(
            make_documents_df(spark, rows), states=3, iterations=n, block_tokens=300
        )
        for n in (0, 1)
    )
    words, counts, emission = map(np.array, zip(*sorted(to_tuples(before.emissions()))))
    sequences = [
        np.searchsorted(words, [*by_hand.lower_words(text), ""]) for _, text in rows
    ]
    expected = HiddenMarkov(*map(np.zeros, (3, (3, 3), emission.shape)))
    model = HiddenMarkov(before.chain.start, before.chain.transition, emission)
    batch = np.concatenate(sequences), lengths_to_offsets(list(map(len, sequences)))
    assert after.history == pytest.approx(
        [model.add_expected_counts(expected, *batch)], rel=1e-6
    )

    transitions = expected.transition + 0.5
    assert after.chain.transition == pytest.approx(
        transitions / transitions.sum(1, keepdims=True), rel=1e-4
    )
    smoothed_counts = (
        expected.emission + 2 * before.chain.masses / before.chain.masses.sum()
    )
    weights = smoothed_counts * ((counts + 0.5) / smoothed_counts.sum(axis=1))[:, None]
    fitted_emission = np.array([row[2] for row in sorted(to_tuples(after.emissions()))])
    # Per-state proportions are quantized to log2 steps of 1/16 when sent, and again when stored.
    assert fitted_emission == pytest.approx(weights / weights.sum(axis=0), rel=0.05)


def test_rare_words_in_large_vocabulary_learn_state_specific_emissions(spark):
    def make_text(n):
        return " ".join(f"{'xy'[n % 2]}{i % 3} rare{n}-{i}" for i in range(700))

    model = LanguageModel.fit(
        make_documents_df(spark, [(n, make_text(n)) for n in range(100)]), states=4
    )
    emissions = {word: emission for word, _, emission in to_tuples(model.emissions())}
    assert len(emissions) == model.distinct_tokens == 70_007
    for rare_word, related_word, unrelated_word in (
        ("rare98-5", "x0", "y0"),
        ("rare99-5", "y0", "x0"),
    ):
        state = np.argmax(emissions[rare_word])
        assert emissions[related_word][state] > 100 * emissions[unrelated_word][state]


def test_handles_empty_training_set(spark, no_documents):
    model = LanguageModel.fit(no_documents)
    assert to_tuples(model.score(no_documents)) == []
    ((*base_fields, score),) = to_tuples(
        model.score(make_documents_df(spark, [(1, "two words")]))
    )
    # The vocabulary holds only the unknown token, so both models give it probability 1.
    assert base_fields == [1, 3, 0, pytest.approx(0)] and score == pytest.approx(0)


def test_outperforms_unigram_baseline_on_held_out_documents(spark, small_folder):
    docs = [
        (row["doc_id"], row["text"]) for row in read_table(small_folder, "documents")
    ]
    held_out_ids = {
        doc_id for doc_id, _ in docs if crc32(str(doc_id).encode()) % 5 == 1
    }
    rows = records(queries.language_model_scores(spark, small_folder))
    base_scores = [
        (r["doc_id"], r["n_tokens"], r["n_known"], r["base_score"]) for r in rows
    ]
    training_texts = [text for doc_id, text in docs if doc_id not in held_out_ids]
    assert_base_scores(base_scores, docs, by_hand.make_unigram_scorer(training_texts))
    assert rows[0]["train_tokens"] == sum(
        r["n_tokens"] for r in rows if not r["held_out"]
    )
    held_out_rows = [row for row in rows if row["held_out"]]
    assert {row["doc_id"] for row in held_out_rows} == held_out_ids
    assert sum(r["score"] for r in held_out_rows) > 0.95 * sum(
        r["base_score"] for r in held_out_rows
    )
