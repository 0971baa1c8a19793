"""Test quality scores against brute-force cosine k-NN, and accuracy on held-out labels."""

import re
from bisect import bisect
from collections import Counter
from dataclasses import replace
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from storepulse.llm import queries
from storepulse.llm.kernels.strings import hash_words
from storepulse.llm.kernels.terms import term_counts
from storepulse.llm.quality import QualityModel
from tests.llm import by_hand
from tests.llm.made_up import EDGE_CASE_ROWS, make_documents_df, generate_text
from tests.support.compare import assert_same_rows, read_table, records, to_tuples


def generate_low_quality_text(seed):
    # Deliberately degrade the text with all caps and excessive punctuation.
    return generate_text(seed, 60).upper().replace(" ", "!!! ")


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int").selectExpr(
        "*", "'x' AS label"
    )


TRAINING = [
    (n, generate_text(n, 60) if n % 3 else generate_low_quality_text(n))
    for n in range(100, 190)
]


@pytest.fixture(scope="module")
def model(spark):
    label_rows = [(n, int(n % 3 > 0)) for n, _ in TRAINING] + [
        (n, 0) for n in range(200, 240)
    ]
    label_rows += [(101, 1), (1, 1), (None, 0), (4, None), (5, 7), (999, 0)]
    duplicates = [(n, generate_text("copied", 60)) for n in range(200, 240)]
    docs = make_documents_df(spark, [*EDGE_CASE_ROWS, *TRAINING, *duplicates])
    return QualityModel.fit(
        docs, labels(spark, label_rows), dimensions=16, neighbours=5
    )


def test_fit_deduplicates_texts_and_ignores_invalid_labels(model):
    assert sorted(model.labels) == [0] * 31 + [1] * 61


def test_scores_are_weighted_nearest_neighbour_votes(spark, model):
    def reference_score(text):
        cosines = (
            model.vectors @ model.space.vectors(term_counts(pa.array([text or ""])))[0]
        )
        nearest = np.argsort(-cosines)[:5]
        weights = np.append(np.maximum(cosines[nearest], 0) ** 4, 1e-3)
        return np.average(
            np.append(model.labels[nearest], model.labels.mean()), weights=weights
        )

    rows = [
        *EDGE_CASE_ROWS,
        (20, generate_low_quality_text(20)),
        (21, f"{generate_low_quality_text(21)} {generate_text(21, 60)}"),
    ]
    expected = [
        (doc_id, round(float(reference_score(text)), 9)) for doc_id, text in rows
    ]
    assert_same_rows(to_tuples(model.score(make_documents_df(spark, rows))), expected)


def reference_term_counts(text):
    """Count a text's word shapes and hashed words without vectorization."""
    char_classes = [
        "A-Z",
        "0-9",
        ".,;:",
        "!?",
        r"\"'`()\[\]{}",
        r"\-_/\\|",
        "#$%&*+<=>@^~",
    ]

    def classify_char(character):
        return next(
            (
                n
                for n, char_class in enumerate(char_classes, 1)
                if re.match(f"[{char_class}]", character)
            ),
            0,
        )

    words = by_hand.words(text)
    shape_counts = Counter()
    hash_counts = Counter()
    for i, word in enumerate(words):
        length_bucket = bisect([4, 8, 16], len(word.encode()))
        is_repeat = word in words[max(i - 2, 0) : i]
        shape_counts[
            (
                "repeat"
                if is_repeat
                else (classify_char(word[0]), classify_char(word[-1]), length_bucket)
            )
        ] += 1
        hash_counts[int(hash_words(pa.array([word]))[0]) % 1_536] += 1
    return shape_counts, hash_counts


def test_scores_match_reference_tfidf_with_exact_svd(spark):
    labelled_rows = TRAINING[:12]
    rows = labelled_rows + [
        (n, f"{generate_low_quality_text(n)} {generate_text(n, n)}")
        for n in range(20, 200, 30)
    ]
    counts_per_doc = [reference_term_counts(text) for _, text in rows]
    doc_freq = Counter(
        term for counters in counts_per_doc for counter in counters for term in counter
    )
    idf = 1 + np.log((1 + len(rows)) / (1 + np.array(list(doc_freq.values()))))

    def l2_normalize(vectors):
        return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)

    counts = np.array(
        [
            [[counter[term] for term in doc_freq] for counter in row]
            for row in counts_per_doc
        ]
    )
    shape_vectors, word_vectors = l2_normalize(np.sqrt(counts) * idf).transpose(1, 0, 2)
    term_vectors = shape_vectors + 0.5 * word_vectors
    latent = l2_normalize(
        term_vectors @ np.linalg.svd(term_vectors[:12], full_matrices=False).Vh[:8].T
    )
    train_labels = np.array([n % 3 > 0 for n, _ in labelled_rows])
    expected = []
    for cosines in latent @ latent[:12].T:
        weights = np.maximum(cosines, 0) ** 4 * (cosines >= np.sort(cosines)[-5])
        expected.append(
            (weights @ train_labels + 1e-3 * train_labels.mean())
            / (weights.sum() + 1e-3)
        )

    docs = make_documents_df(spark, list(enumerate(text for _, text in rows)))
    labels_df = labels(spark, list(enumerate(train_labels.astype(int).tolist())))
    scores = to_tuples(
        QualityModel.fit(docs, labels_df, dimensions=8, neighbours=5).score(docs)
    )
    assert [score for _, score in sorted(scores)] == pytest.approx(expected, abs=1e-4)


def test_all_tied_neighbours_vote_and_threshold_is_inclusive(spark, model):
    duplicate_vectors = np.repeat(
        model.space.vectors(term_counts(pa.array([generate_low_quality_text(1)]))),
        2,
        axis=0,
    )
    tied_model = replace(
        model, vectors=duplicate_vectors, labels=np.array([0.0, 1.0]), neighbours=1
    )
    docs = make_documents_df(spark, [(1, generate_low_quality_text(1))])
    assert to_tuples(tied_model.score(docs)) == [(1, 0.5)]
    assert_same_rows(tied_model.accepted(docs), docs)


def test_drops_low_quality_rows_and_preserves_columns(spark, model):
    expected_rows = [
        (1, None),
        (2, ""),
        (None, generate_text(3, 80)),
        (4, generate_text(4, 80)),
        (4, generate_text(4, 80)),
    ]
    accepted_df = model.accepted(
        make_documents_df(
            spark,
            [
                *expected_rows,
                (5, generate_low_quality_text(5)),
                (None, generate_low_quality_text(6)),
            ],
        )
    )
    assert_same_rows(accepted_df, make_documents_df(spark, expected_rows))


def test_training_sample_is_capped_at_max_labelled(spark):
    labels_df = labels(spark, [(n, 1) for n, _ in TRAINING] + [(7, 0)])
    docs = make_documents_df(
        spark, TRAINING + [(7, generate_text(-n, 9)) for n in range(50)]
    )
    assert len(QualityModel.fit(docs, labels_df, max_labelled=100).labels) == 100


def test_scores_are_neutral_without_labels(spark, no_documents):
    empty_model = QualityModel.fit(no_documents, labels(spark, []))
    assert to_tuples(empty_model.score(no_documents)) == []
    assert to_tuples(
        empty_model.score(make_documents_df(spark, [(1, generate_low_quality_text(1))]))
    ) == [(1, 0.5)]


def test_quality_scores_query_predicts_held_out_labels(spark, medium_folder):
    scores = {
        row["doc_id"]: row
        for row in records(queries.quality_scores(spark, medium_folder))
    }
    assert all(
        r["held_out"] == (crc32(str(n).encode()) % 3 == 1) for n, r in scores.items()
    )
    for row in scores.values():
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)
    held_out_rows = [
        r
        for r in read_table(medium_folder, "labels")
        if scores[r["doc_id"]]["held_out"]
    ]
    for label in (0, 1):
        predicted = [
            scores[row["doc_id"]]["predicted"]
            for row in held_out_rows
            if row["quality"] == label
        ]
        assert predicted.count(label) >= 0.9 * len(predicted)
