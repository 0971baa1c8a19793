"""Five-stage pipeline that turns raw documents into training tokens.

Each stage takes the session, the previous stage's output, and the directory containing the
`labels` and `benchmark` tables. Its result is written as Parquet to the shared checkpoint
directory, so losing an executor only reruns that executor's tasks. All stages but the last preserve
their input columns, whatever their names. Empty input gives empty output. Text is never truncated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.llm.decontamination import Benchmark
from storepulse.llm.near_duplicates import drop_near_duplicates
from storepulse.llm.personal_data.detector import Detector
from storepulse.llm.queries import (
    quality_model,
    read_documents,
    read_table,
    tokens_with_digests,
)
from storepulse.storage.scratch import stage


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents by a vote of their labelled neighbours. Ties are kept.

    Null and empty texts get the overall majority label. Duplicate rows get the same result.
    """
    return quality_model(docs, sf_dir).accepted(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate each near-duplicate cluster to a single row, the one with the smallest id.

    Null, empty and blank texts form one cluster. Null ids sort last.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain a benchmark item of any length. Null and empty texts never match.

    The edit distance threshold is inclusive. Duplicate rows get the same result.
    """
    return Benchmark(read_table(spark, sf_dir, "benchmark")).clean(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII in every row, including duplicates, and recompute `n_chars` if present.

    Null and empty texts are unchanged, as are spans that score equally as PII and as plain text.
    """
    masked = Detector.default().mask(docs)
    if "n_chars" not in docs.columns:
        return masked
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return masked.withColumn("n_chars", F.coalesce(length, "n_chars"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids, with digests of the ids and decoded text. Duplicates are kept.

    Null and empty texts have no tokens. Among pairs of equal rank, the leftmost is merged first.
    """
    return tokens_with_digests(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", mask_personal_data),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`."""
    docs = read_documents(spark, sf_dir)
    for name, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir), name)
    return docs
