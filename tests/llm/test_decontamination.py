"""Test benchmark matching against brute-force edit distance on synthetic items and edited copies."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from storepulse.llm import queries
from storepulse.llm.decontamination import Benchmark, LocalIndex
from storepulse.llm.kernels import windows
from storepulse.llm.kernels.edit_distance import banded_alignments, cgk_embed, hash_keys
from storepulse.llm.kernels.windows import Sequences
from tests.llm import by_hand
from tests.llm.made_up import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
)
from tests.support.compare import assert_same_rows, read_table, to_tuples

WORDS = st.lists(st.integers(1, 3), min_size=1, max_size=9)
BOTH_PLANS = pytest.mark.parametrize(
    "broadcast_bytes", [1 << 27, 0], ids=["broadcast", "joined"]
)


def apply_random_edits(text, n_edits, rng):
    words = text.split()
    for _ in range(n_edits):
        pos, (n_deleted, n_inserted) = rng.randrange(len(words)), rng.choice(
            [(0, 1), (1, 0), (1, 1)]
        )
        words[pos : pos + n_deleted] = [generate_text(rng.random(), 1)] * n_inserted
    return " ".join(words)


@given(WORDS, WORDS)
@settings(deadline=None)
def test_banded_alignments_find_minimum_edit_distance(pattern, text):
    text = [0] * 9 + text + [0] * 11
    lengths = np.array([len(pattern)])
    alignments = banded_alignments(
        np.array([[*pattern, 0, 0]]), lengths, np.array([text]), 9
    )
    (edits,), (start,), (end,) = alignments
    assert edits == by_hand.substring_edit_distance(pattern, text)
    assert edits == by_hand.substring_edit_distance(pattern, text[start:end])


def test_cgk_embeddings_resynchronize_after_insertion():
    original = np.arange(1, 61)
    sequences = np.array([original, np.insert(original, 2, 99)[:60], original[::-1]])
    baseline, shifted, unrelated = np.moveaxis(cgk_embed(sequences, range(200)), 2, 0)
    assert (baseline != shifted).mean() < 0.4 and (baseline != unrelated).mean() > 0.9


def make_benchmark(spark, items, **options):
    return Benchmark(
        spark.createDataFrame(items, "item_id long, text string"), **options
    )


@pytest.mark.parametrize("target_recall", [0.95, 0.995])
def test_meets_target_recall_at_edit_limit_without_false_positives(
    spark, target_recall
):
    rng = Random(0)
    items = [(n, generate_text(n, rng.randint(8, 90))) for n in range(300)]
    benchmark = make_benchmark(spark, items, target_recall=target_recall)
    assert all(
        size.recall >= target_recall for size in benchmark.index.prober.size_classes
    )

    limits = [(item, int(len(item.split()) * 0.15 + 1e-9)) for _, item in items]
    copies = [
        apply_random_edits(item, limit + extra_edits, rng)
        for extra_edits in (0, 2)
        for item, limit in limits
    ]
    docs = [
        (n, f"{generate_text(-n, n % 9)} {c} {generate_text(n / 7, n % 4)}")
        for n, c in enumerate(copies)
    ]
    expected = set(by_hand.benchmark_matches(docs, items))
    actual = {
        match[:4]
        for match in to_tuples(benchmark.matches(make_documents_df(spark, docs)))
    }
    assert actual <= expected and len(actual) >= target_recall * len(expected)


@BOTH_PLANS
def test_matching_is_consistent_across_item_lengths_and_scripts(spark, broadcast_bytes):
    rng = Random(1)
    preamble = generate_text("preamble", 150)
    texts = [
        "Zugzwang",
        *(
            generate_text(n_words, n_words)
            for n_words in (2, 4, 7, 128, 129, 256, 257, 2_000)
        ),
    ]
    texts += [f"{preamble} {generate_text(f'question {n}', 150)}" for n in range(12)]
    texts += [
        "again " * 300,
        "小明有三个苹果，小红有五个苹果。请问他们一共有多少个苹果？",
    ]
    copies = [
        preamble,
        "again " * 254,
        "again " * 255,
        "题目：" + texts[-1].replace("三", "四"),
    ]
    for text in texts:
        words = text.split()
        first_half = " ".join(words[: len(words) // 2])
        copies += [text, first_half, f"{first_half} {generate_text(1, 400)} {text}"]
        copies += [
            apply_random_edits(text, int(len(words) * ratio), rng)
            for ratio in (0.1, 0.3)
        ]
    items = list(enumerate(texts))
    docs = [
        (n, f"{generate_text(-n, n % 5)} {copy} {generate_text(n, n % 3)}")
        for n, copy in enumerate(copies)
    ]

    expected = set(by_hand.benchmark_matches(docs, items))
    benchmark = make_benchmark(spark, items, broadcast_bytes=broadcast_bytes)
    actual = {
        match[:4]
        for match in to_tuples(benchmark.matches(make_documents_df(spark, docs)))
    }
    assert {match for match in expected if not match[3]} <= actual <= expected
    assert len(actual) >= 0.95 * len(expected) and (3, len(items) - 1, 26, 1) in actual
    contaminated_ids = {doc_id for doc_id, _, n_words, _ in actual if n_words >= 3}
    clean_df = benchmark.clean(make_documents_df(spark, docs), min_words=3).select(
        "doc_id", "text"
    )
    assert_same_rows(
        to_tuples(clean_df), [row for row in docs if row[0] not in contaminated_ids]
    )


def test_long_item_is_verified_over_its_full_length(spark):
    words = generate_text("long item", 20_000).split()
    edited = [f"other{i}" if i % 10 == 5 else word for i, word in enumerate(words)]
    texts = [edited, words[:17_000], words[:16_999], words[-254:]]
    index = LocalIndex(make_benchmark(spark, [(7, " ".join(words))]).index)
    actual = index.matches(pa.array(map(" ".join, texts))).to_pylist()
    expected = [
        [(7, 20_000, 2_000, 0, 20_000)],
        [(7, 20_000, 3_000, 0, 17_000)],
        [],
        [],
    ]
    assert [[tuple(match.values()) for match in row] for row in actual] == expected


@pytest.mark.parametrize("own_words", [9, 20])
def test_shared_prompt_does_not_make_every_item_a_candidate(spark, own_words):
    prompt = generate_text("prompt", 40 - own_words)
    rng = Random(2)
    items = [
        (n, f"{prompt} {generate_text(f'question {n}', own_words)}")
        for n in range(4_000)
    ]
    index = LocalIndex(make_benchmark(spark, items).index)
    assert index.candidates(Sequences.of(pa.array([prompt]))).shape[1] < len(items) / 10
    copies = pa.array(apply_random_edits(item, 6, rng) for _, item in items[:200])
    ids = [
        {match["item_id"] for match in row} for row in index.matches(copies).to_pylist()
    ]
    assert sum(n in matched_ids for n, matched_ids in enumerate(ids)) >= 0.95 * len(ids)


def test_unrelated_text_with_same_small_vocabulary_embeds_few_windows(
    spark, monkeypatch
):
    rng, embedded = Random(3), []

    def make_text(n_words):
        return " ".join(f"w{rng.randrange(60)}" for _ in range(n_words))

    index = LocalIndex(
        make_benchmark(spark, [(n, make_text(40)) for n in range(300)]).index
    )
    monkeypatch.setattr(
        windows, "hash_keys", lambda *args: embedded.extend(args[0]) or hash_keys(*args)
    )
    assert index.matches(pa.array([make_text(20_000)])).to_pylist() == [[]]
    assert len(embedded) < 20


def test_scans_documents_three_times_when_benchmark_exceeds_broadcast_limit(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    items = [(n, generate_text(n, 30)) for n in range(2_000)]
    docs_df = make_documents_df(spark, items[:50]).select("doc_id", "text")
    benchmark = make_benchmark(spark, items, broadcast_bytes=1_000, filter_bytes=1_000)
    actual = to_tuples(
        benchmark.matches(docs_df.mapInArrow(count_rows, docs_df.schema))
    )
    assert_same_rows(actual, [(n, n, 30, 0, 0, 30) for n in range(50)])
    assert rows_read.value == 3 * 50


@BOTH_PLANS
def test_handles_edge_case_documents_and_items(spark, broadcast_bytes):
    first = generate_text("first", 20)
    second = generate_text("second", 40)
    items = [
        (1, first),
        (1, first),
        (2, second),
        (None, second),
        (3, None),
        (4, ""),
        (5, "One"),
    ]
    items_df = spark.createDataFrame(items, "item_id long, text string")
    rows = [
        *EDGE_CASE_ROWS,
        (20, f"{LONG_TEXT} {first}"),
        (21, "“" + first.upper().replace(" ", "!!\n")),
        (22, f"new {second.replace(' ', ' odd ', 2)} {first.rsplit(' ', 2)[0]}"),
        *[(None, f"{first.replace(' ', ' odd ', 1)} {first} {first}")] * 2,
        (23, " ".join(second.split()[:20])),
        (24, " ".join(second.split()[20:])),
    ]
    benchmark = Benchmark(items_df, broadcast_bytes=broadcast_bytes)
    docs_df = make_documents_df(spark, rows)
    expected = [
        (20, 1, 20, 0, 180_000, 180_020),
        (21, 1, 20, 0, 0, 20),
        (22, 1, 20, 2, 43, 61),
    ]
    expected += [
        (22, 2, 40, 2, 1, 43),
        (22, None, 40, 2, 1, 43),
        *[(None, 1, 20, 0, 21, 41)] * 2,
    ]
    assert_same_rows(
        to_tuples(benchmark.matches(docs_df)), [*expected, (4, 5, 1, 0, 0, 1)]
    )
    clean_rows = [row for row in (*EDGE_CASE_ROWS, *rows[-2:]) if row != (4, "One")]
    assert_same_rows(benchmark.clean(docs_df), make_documents_df(spark, clean_rows))


def test_handles_empty_benchmark_or_corpus(spark, no_documents):
    docs_df = make_documents_df(spark, [(1, generate_text(1, 30))])
    items_df = docs_df.withColumn("item_id", docs_df.doc_id)
    assert to_tuples(Benchmark(items_df).matches(no_documents)) == []
    assert_same_rows(Benchmark(items_df.limit(0)).clean(docs_df), docs_df)


def test_benchmark_matches_query_on_sample_documents(spark, medium_folder):
    docs, items = (
        [(row[key], row["text"]) for row in read_table(medium_folder, table)]
        for table, key in (("documents", "doc_id"), ("benchmark", "item_id"))
    )
    actual = [
        match[:4]
        for match in to_tuples(queries.benchmark_matches(spark, medium_folder))
    ]
    assert actual
    assert_same_rows(actual, by_hand.benchmark_matches(docs, items))
