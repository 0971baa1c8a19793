"""Test PII detection and masking. All names, addresses, numbers and keys are synthetic."""

import re
from collections import Counter
from hashlib import sha256
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from storepulse.llm import queries
from storepulse.llm.kernels.semi_markov import (
    Segments,
    decode,
    pruning_threshold,
    posterior,
)
from storepulse.llm.personal_data.detector import Detector
from storepulse.llm.personal_data.examples import generate_synthetic_examples
from storepulse.llm.personal_data.features import Tokens
from tests.llm import by_hand
from tests.llm.made_up import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
)
from tests.support.compare import assert_same_rows, read_table, records, to_tuples

LABELLED_SCHEMA = "text string, spans array<struct<start:int,end:int,kind:string>>"


@pytest.fixture(scope="module")
def detector():
    return Detector.default()


def detect_spans(detector, text):
    return detector.spans(pa.array([text])).get(0, [])


def enumerate_segmentations(segments, num_kinds, start=0):
    """Yield every non-overlapping segmentation as a tuple of (segment index, kind) pairs."""
    yield ()
    for row in np.flatnonzero(segments.first >= start):
        for rest in enumerate_segmentations(
            segments, num_kinds, segments.first[row] + segments.length[row]
        ):
            yield from (((row, kind), *rest) for kind in range(num_kinds))


@pytest.mark.parametrize("seed", range(12))
def test_posterior_and_decode_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    candidates = np.array(
        [(start, length) for start in range(6) for length in (1, 2, 3)]
    )
    starts, lengths = candidates[rng.random(18) < 0.7].T
    scores = rng.normal(-1, 1.4, (len(starts), 2))
    transitions = rng.normal(size=(2, 2))
    segments = Segments(starts, lengths, scores)
    paths = list(enumerate_segmentations(segments, 2))

    segment_counts = np.zeros((len(paths), *scores.shape))
    transition_counts = np.zeros((len(paths), 2, 2))
    for path_idx, path in enumerate(paths):
        for (row, kind), next_segment in zip(path, [*path[1:], None]):
            segment_counts[path_idx, row, kind] = 1
            if next_segment and starts[next_segment[0]] == starts[row] + lengths[row]:
                transition_counts[path_idx, kind, next_segment[1]] += 1
    weights = np.exp(
        (segment_counts * scores).sum(axis=(1, 2))
        + (transition_counts * transitions).sum(axis=(1, 2))
    )

    log_partition, marginals, transition_marginals = posterior(
        segments, np.zeros_like(starts), transitions
    )
    assert log_partition == pytest.approx(np.log(weights.sum()))
    assert marginals == pytest.approx(np.average(segment_counts, 0, weights))
    assert transition_marginals == pytest.approx(
        np.average(transition_counts, 0, weights)
    )
    best_path = [
        (starts[row], starts[row] + lengths[row], kind)
        for row, kind in paths[weights.argmax()]
    ]
    assert decode([segments], transitions) == best_path


def test_decode_ties_prefer_no_span_then_first_kind():
    tied_segments = Segments(
        np.array([0, 2]), np.array([1, 2]), np.array([[0.0, 0.0], [1.5, 1.5]])
    )
    assert decode([tied_segments], np.zeros((2, 2))) == [(2, 4, 0)]


def test_pruning_drops_most_spans_but_none_above_threshold(detector):
    lines = [line for line, _ in generate_synthetic_examples(900, seed=2)]
    tokens = Tokens(pa.array(lines))
    model = detector.model

    def get_scores_above_threshold(blocks):
        return {
            (spans.first[row], spans.length[row], kind): spans.scores[row, kind]
            for spans in blocks
            for row, kind in np.argwhere(
                spans.scores > pruning_threshold(model.transitions)
            )
        }

    all_spans = model.all_spans(tokens)
    retained_blocks = list(model.promising_spans(tokens))
    assert len(retained_blocks) > 1 and get_scores_above_threshold(
        retained_blocks
    ) == get_scores_above_threshold([all_spans])
    assert sum(len(spans.first) for spans in retained_blocks) < len(all_spans.first) / 3


def test_spans_are_independent_of_batching(detector):
    lines = [line for line, _ in generate_synthetic_examples(150, seed=3)]
    batch_spans = detector.spans(pa.array(lines))
    assert [detect_spans(detector, line) for line in lines] == [
        batch_spans.get(n, []) for n in range(150)
    ]


PIECES = [
    "4111",
    "1111",
    "4111111111111111",
    "255",
    "256",
    "0",
    "+1",
    "a@b",
    "1.2",
    *" .-@_(\né",
]


@given(st.lists(st.sampled_from(PIECES), max_size=14).map("".join))
@settings(deadline=None, max_examples=300)
def test_pattern_matches_are_always_preserved(detector, text):
    actual = [
        (kind, start, end)
        for start, end, kind, is_pattern_match in detect_spans(detector, text)
        if is_pattern_match
    ]
    assert actual == by_hand.find_pattern_spans(text)


def test_exact_span_precision_and_recall_on_held_out_lines(detector):
    lines, spans = zip(*generate_synthetic_examples(600, seed=1))
    expected = {
        (row, *span) for row, row_spans in enumerate(spans) for span in row_spans
    }
    actual = {
        (row, *s[:3])
        for row, row_spans in detector.spans(pa.array(lines)).items()
        for s in row_spans
    }
    assert len(expected & actual) >= 0.98 * max(len(expected), len(actual))


@pytest.mark.parametrize(
    "sentence, entity, kind",
    [
        ("Please ring {} after six.", "(212) 555-0187", "phone"),
        ("😀 Her card was {}, she said.", "4111 1111 1111 1112", "card"),
        ("Questions go to {} instead.", "ana [at] example [dot] org", "email"),
        ("It answers on {} now.", "2001:db8::8a2e:7334", "ip"),
        (
            'Set token = "{}" first.',
            "0f3a9c1d2b4e5f60718293a4b5c6d7e8f9012345",
            "secret",
        ),
        ("His number is {}.", "078-05-1120", "ssn"),
        ("We met {} at noon.", "Dr. Nora Vilaseca", "name"),
        ("{}", "415-555-0132", "phone"),
        ("17,{},2024,3.5", "415-555-0132", "phone"),
        ("1041 {} 2019", "415-555-0132", "phone"),
        ("7\t{}\t12", "078-05-1120", "ssn"),
        ("{} 03/28 123", "4111 1111 1111 1111", "card"),
    ],
)
def test_model_detects_entities_missed_by_patterns(detector, sentence, entity, kind):
    start = sentence.index("{}")
    actual = detect_spans(detector, sentence.format(entity))
    assert actual == [(start, start + len(entity), kind, False)]


@pytest.mark.parametrize(
    "text",
    [
        "Version 2.0 of 2024-03-15 costs $1,299.99, weighs 3.5 kg, ships at 10:30 (see p. 12).",
        "years 1990 1991 1992 1993",
        "Scores: 120 135 1500",
        "Its md5 is d41d8cd98f00b204e9800998ecf8427e.",
        "Parcel 4111111111111112 left the depot.",
    ],
)
def test_non_pii_numbers_are_not_flagged(detector, text):
    assert detect_spans(detector, text) == []


@pytest.mark.parametrize(
    "between, form, largest",
    [(" ", ".0f", 1e4), (" ", ".0f", 2e3), (",", ".0f", 1e5), ("\t", ".2f", 1e3)],
)
def test_numeric_tables_are_rarely_flagged_and_mostly_pruned(
    detector, between, form, largest
):
    rng = Random(0)
    rows = (
        [rng.uniform(0, largest) for _ in range(rng.randint(5, 14))]
        for _ in range(2000)
    )
    table = "\n".join(between.join(format(cell, form) for cell in row) for row in rows)
    assert (
        sum(
            not is_pattern_match
            for *_, is_pattern_match in detect_spans(detector, table)
        )
        <= 2
    )
    tokens = Tokens(pa.array([table]))
    scored_count = sum(
        len(spans.first) for spans in detector.model.promising_spans(tokens)
    )
    assert scored_count < len(detector.model.all_spans(tokens).first) / 2


# Handwritten independently of the training data generator. Entities are marked «kind|text».
ANNOTATED_TEXT = """
My name is «name|Maria Gonzalez» and I live at «address|12 Baker Street» with two cats.
The meeting was chaired by «name|Mrs. Okafor», who thanked the Finance Committee for its work.
Between 1914 and 1918 the price of wheat rose from 31 to 72 shillings a quarter.
You can reach the landlord on «phone|415-555-0132» after 6 pm on weekdays.
Last spring «name|David Lindqvist» moved from Cape Town to New Delhi.
Table 3 lists the totals for each quarter: 1204, 1377, 1190 and 1563.
Dear «name|Hiroshi Tanabe», thank you for your order of 14 March.
The United Nations adopted Resolution 1325 on 31 October 2000.
Send the forms to «address|450 Juniper Avenue» before the end of the month.
Our build 10.4.2 fixed issue 48213 and shrank the archive to 5,120 kB.
Write to «email|j.ferreira (at) example (dot) net» if the link is broken.
The Atlantic Ocean covers about 85,133,000 square kilometres.
Her social security number, «ssn|219-09-9999», was printed on the envelope.
Flight 447 left at 19:29 and was due to land at 10:03 the next day.
The witness, «name|Emily Thornbury», said that she had seen nothing unusual.
Chapter 7 Advanced Topics begins on page 212.
For support call «phone|020 7946 0018» or use the form on our site.
The final score was 3-1, after 0-0 at half time.
According to «name|Tobias Wrenfield», the bridge was never finished.
Mix 250 g of flour with 125 g of butter and bake at 180 degrees for 25 minutes.
The router kept the lease for «ip|fe80::1c2d:3e4f:5a6b» overnight.
Set api_key=«secret|Zk81mQp02LxV7tRb55nHc9Ya» in the environment and restart.
We asked «name|Prof. Adeyemi» to review the second draft.
The Royal Society was founded in 1660 in Gresham College.
"""


def test_precision_and_recall_on_handwritten_text(detector):
    text = re.sub(r"«\w+\||»", "", ANNOTATED_TEXT)
    expected = set(re.findall(r"«(\w+)\|(.*?)»", ANNOTATED_TEXT))
    actual = {
        (kind, text[start:end]) for start, end, kind, _ in detect_spans(detector, text)
    }
    assert len(actual & expected) >= 0.9 * len(actual), actual - expected
    assert len(actual & expected) >= 0.8 * len(expected), expected - actual


def test_long_runs_take_linear_time(detector):
    for text in (
        "a" * 200_000 + " @",
        "7" * 200_000,
        "0" * 5_000 + "999.1.1.1",
        "1 " * 20_000,
    ):
        assert not any(
            is_pattern_match for *_, is_pattern_match in detect_spans(detector, text)
        )


def test_masking_changes_only_detected_spans(spark, detector, no_documents):
    masked_by_text = {
        f"{LONG_TEXT} ana@example.org": f"{LONG_TEXT} <EMAIL>",
        "é\nat 10.0.0.7, or +1 (202) 555-0143.\nbye": "é\nat <IP>, or <PHONE>.\nbye",
        "both root@10.0.0.7 overlap": "both <EMAIL> overlap",
    }
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate(masked_by_text, start=20),
        (None, "both root@10.0.0.7 overlap"),
    ]
    docs = make_documents_df(spark, rows)
    expected = [
        row | {"text": masked_by_text.get(row["text"], row["text"])}
        for row in records(docs)
    ]
    assert_same_rows(detector.mask(docs), expected)
    has_spans = [(doc_id, text in masked_by_text) for doc_id, text in rows]
    assert_same_rows(
        [(i, bool(spans)) for i, spans in to_tuples(detector.find(docs))], has_spans
    )
    assert (
        to_tuples(detector.find(no_documents))
        == to_tuples(detector.mask(no_documents))
        == []
    )


def test_fit_learns_from_labelled_lines(spark):
    lines = [(f"badge X{n} on floor {n}", [(6, 10, "ssn")]) for n in range(100, 300)]
    lines += [(f"odd {n}", [None, (None, 3, "ssn"), (0, 3, None)]) for n in range(9)]
    custom_detector = Detector.fit(
        spark.createDataFrame([*lines, (None, None)], LABELLED_SCHEMA), max_examples=150
    )
    assert detect_spans(custom_detector, "badge X999 on floor 7") == [
        (6, 10, "ssn", False)
    ]


def test_fit_learns_names_without_titles(spark):
    def make_example(n):
        name = generate_text(n, 2).title()
        return (
            f"{generate_text(-n, 3)} met {name} near {generate_text(n / 3, 2).title()}",
            name,
        )

    lines = [
        (t, [(t.index(n), t.index(n) + len(n), "name")])
        for t, n in map(make_example, range(1, 300))
    ]
    custom_detector = Detector.fit(spark.createDataFrame(lines, LABELLED_SCHEMA))
    assert detect_spans(custom_detector, "so we met Zoe Quill near Lake Huron") == [
        (10, 19, "name", False)
    ]


def test_personal_data_spans_query_on_sample_documents(spark, medium_folder):
    rows = records(queries.personal_data_spans(spark, medium_folder))
    rows_by_id = {row["doc_id"]: row for row in rows}
    for doc in read_table(medium_folder, "documents"):
        row, spans = rows_by_id[doc["doc_id"]], by_hand.find_pattern_spans(doc["text"])
        serialized_spans, kind_counts = [
            ":".join(map(str, span)) for span in spans
        ], Counter(s[0] for s in spans)
        assert (
            row["base_sha256"]
            == sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert all(
            row[f"n_{kind}"] == kind_counts[kind]
            for kind in ("email", "ip", "card", "phone")
        )
        assert set(serialized_spans) <= set(row["spans"].split(","))
        assert row["spans"].count("secret") == doc["text"].lower().count('token = "')
