"""Test each pipeline stage on the previous stage's output.

The email address and the low-quality documents are synthetic.
"""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from storepulse.llm.queries import QUALITY_FOLDS, read_table
from storepulse.llm.rows import is_held_out
from storepulse.storage.scratch import stage
from tests.llm import by_hand
from tests.llm.made_up import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
)
from tests.support.compare import assert_same_rows, to_tuples

BENCHMARK_ITEM = generate_text("item", 30)
CLEAN = [(n, generate_text(n, 200)) for n in range(100, 130)] + [
    (1, None),
    (None, LONG_TEXT),
]
LOW_QUALITY = [(n, generate_text(n, 200).replace(" ", "$$$ ")) for n in range(200, 220)]
DUPLICATES = [
    (2, ""),
    CLEAN[0],
    (300, CLEAN[1][1]),
    (None, CLEAN[2][1].replace(" ", "\n")),
]
CONTAMINATED = [(400, f"{generate_text(400, 100)} {BENCHMARK_ITEM}")]
WITH_PII = [(500, f"{generate_text(500, 100)} ana@example.org")]
MASKED = [(500, f"{generate_text(500, 100)} <EMAIL>")]


@pytest.fixture
def folder(spark, tmp_path):
    labels = [
        (n, quality)
        for quality, rows in enumerate([LOW_QUALITY, CLEAN])
        for n, _ in rows
    ]
    tables = {
        "labels": spark.createDataFrame(labels, "doc_id long, quality int"),
        "benchmark": spark.createDataFrame(
            [(0, BENCHMARK_ITEM)], "item_id long, text string"
        ),
        "documents": make_documents_df(spark, []),
    }
    for name, df in tables.items():
        df.coalesce(1).write.parquet(str(tmp_path / f"{name}.parquet"))
    return str(tmp_path)


def test_chained_stages_produce_expected_rows(spark, folder):
    docs_df = make_documents_df(
        spark, LOW_QUALITY + DUPLICATES + CONTAMINATED + WITH_PII + CLEAN
    )
    expected_by_stage = [
        DUPLICATES + CONTAMINATED + WITH_PII,
        CONTAMINATED + WITH_PII,
        WITH_PII,
        MASKED,
    ]
    *filters, (_, tokenize) = corpus_pipeline.STAGES
    for (name, function), rows in zip(filters, expected_by_stage, strict=True):
        docs_df = stage(function(spark, docs_df, folder), name)
        assert_same_rows(docs_df, make_documents_df(spark, rows + CLEAN))

    encode = by_hand.make_tiktoken_encoder().encode_ordinary
    texts = [(doc_id, text or "") for doc_id, text in MASKED + CLEAN]
    expected = [
        (doc_id, encode(text), sha256(text.encode()).hexdigest())
        for doc_id, text in texts
    ]
    tokens_df = tokenize(spark, docs_df, folder).select(
        "doc_id", "ids", "decoded_sha256"
    )
    assert_same_rows(to_tuples(tokens_df), expected)


# Indices of the EDGE_CASE_ROWS that are near-duplicates of an earlier row. Rows with no words
# count as duplicates of each other.
EDGE_CASE_NEAR_DUPLICATES = [1, 2, 7, 9, 11, 13, 15]


@pytest.mark.parametrize("name, function", corpus_pipeline.STAGES[:-1])
def test_filter_stages_handle_edge_case_rows(spark, folder, name, function):
    # Dropping 4 of the item's 30 words puts the copy exactly at the edit limit.
    boundary_rows = (
        [(20, " ".join(BENCHMARK_ITEM.split()[:26]))] * 2
        if name == "decontamination"
        else []
    )
    dropped_indices = EDGE_CASE_NEAR_DUPLICATES if name == "near_duplicates" else []
    expected = [row for i, row in enumerate(EDGE_CASE_ROWS) if i not in dropped_indices]
    result_df = stage(
        function(
            spark, make_documents_df(spark, EDGE_CASE_ROWS + boundary_rows), folder
        ),
        name,
    )
    assert_same_rows(result_df, make_documents_df(spark, expected))


def test_quality_filter_keeps_documents_on_tie(spark, folder):
    docs_df = make_documents_df(
        spark, [(n, "equally often good and bad") for n in range(100, 220)]
    )
    labels_df = read_table(spark, folder, "labels").filter(~is_held_out(QUALITY_FOLDS))
    one_per_class_df = (
        labels_df.filter("doc_id >= 100")
        .groupBy("quality")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    docs_df = docs_df.join(one_per_class_df, "doc_id", "left_semi")
    assert corpus_pipeline.keep_good_quality(spark, docs_df, folder).count() == 2


def test_tokenize_handles_edge_case_rows(spark, folder):
    rows = [*EDGE_CASE_ROWS, (20, "aaaaaaa")]
    encode = by_hand.make_tiktoken_encoder().encode_ordinary
    tokens_df = corpus_pipeline.tokenize(
        spark, make_documents_df(spark, rows), folder
    ).select("doc_id", "ids")
    assert_same_rows(
        to_tuples(tokens_df), [(doc_id, encode(text or "")) for doc_id, text in rows]
    )


def test_pipeline_handles_empty_input(spark, folder):
    assert to_tuples(corpus_pipeline.run(spark, folder)) == []
