"""Queries that run each corpus operator on a folder of Parquet tables with standard settings.

For operators with large output, such as tokens or rewritten texts, the query returns counts and
digests that can be compared between runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.llm.byte_pairs import BytePairCodec
from storepulse.llm.decontamination import Benchmark
from storepulse.llm.jaccard.join import JaccardJoin
from storepulse.llm.language_model import LanguageModel
from storepulse.llm.licenses.scanner import LicenseScanner
from storepulse.llm.near_duplicates import near_duplicate_groups
from storepulse.llm.neighbours import VectorIndex
from storepulse.llm.personal_data.detector import Detector
from storepulse.llm.personal_data.patterns import PATTERN_KINDS
from storepulse.llm.quality import ACCEPTANCE_THRESHOLD, QualityModel
from storepulse.llm.repeated_substrings import remove_repeated_substrings
from storepulse.llm.rows import is_held_out
from storepulse.llm.sharding import assign_shards
from storepulse.operators.skew import repartition_small_scan

LANGUAGE_MODEL_FOLDS = 5
QUALITY_FOLDS = 3


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table `name` from `folder`."""
    return spark.read.parquet(f"{str(folder).rstrip('/')}/{name}.parquet")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the documents table, repartitioning if the scan would leave most cores idle."""
    return repartition_small_scan(read_table(spark, folder, "documents"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return counts and a digest of each document's PII pattern matches, plus all spans as text."""

    def format_spans(spans: Column | str) -> Column:
        triples = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(triples, ",")

    detections = Detector.default().find(read_documents(spark, folder))
    return detections.withColumn(
        "base", F.expr("filter(spans, s -> s.by_pattern)")
    ).select(
        "doc_id",
        *(
            F.expr(f"bigint(size(filter(base, s -> s.kind = '{kind}'))) AS n_{kind}")
            for kind in PATTERN_KINDS
        ),
        F.sha2(format_spans("base"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
        F.expr("bigint(size(spans) - size(base)) AS n_added"),
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under models trained on 80% of the documents."""
    docs = read_documents(spark, folder)
    held_out = is_held_out(LANGUAGE_MODEL_FOLDS)
    model = LanguageModel.fit(docs.filter(~held_out))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def license_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's confirmed licence families and the supporting paragraphs."""
    scanner = LicenseScanner.fit(read_table(spark, folder, "documents"))
    return scanner.scan(read_documents(spark, folder))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per benchmark item found in a document, verbatim or lightly edited."""
    return Benchmark(read_table(spark, folder, "benchmark")).matches(
        read_documents(spark, folder)
    )


def shard_assignment(spark: SparkSession, folder: str, shards: int = 40) -> DataFrame:
    """Return each document's shard and slot. Balancing by bytes does not guarantee stable shards."""
    checksum = F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32")
    docs = read_table(spark, folder, "documents")
    assignments = assign_shards(docs, shards, carry=["doc_id", checksum])
    return assignments.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "group_split",
    )


def nearest_neighbours(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Find the `k` nearest other embeddings for each embedding whose id is divisible by 100."""
    embeddings = read_table(spark, folder, "embeddings")
    return VectorIndex.build(embeddings, k).search(
        embeddings.filter("vec_id % 100 = 0"), k
    )


def token_round_trip(
    spark: SparkSession, folder: str, ranks_path: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded bytes."""
    return tokens_with_digests(read_documents(spark, folder), ranks_path).drop("ids")


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's total and removed word counts and a digest of its deduplicated text."""
    return remove_repeated_substrings(read_documents(spark, folder)).selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(text, 256) AS kept_sha256"
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's quality with a model trained on labels for two thirds of them."""
    docs = read_documents(spark, folder)
    return (
        quality_model(docs, folder)
        .score(docs)
        .select(
            "doc_id",
            is_held_out(QUALITY_FOLDS).alias("held_out"),
            "score",
            (F.col("score") >= ACCEPTANCE_THRESHOLD).cast("int").alias("predicted"),
        )
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash and the first document in its near-duplicate group."""
    return near_duplicate_groups(read_documents(spark, folder)).withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def jaccard_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's 4-word shingle count and its group's first document at 85% similarity."""
    return JaccardJoin(shingle_words=4, percent=85).groups(
        read_documents(spark, folder)
    )


def quality_model(docs: DataFrame, folder: str) -> QualityModel:
    """Fit a quality model on `docs` using the labels in `folder`, excluding the held-out fold."""
    labels = read_table(docs.sparkSession, folder, "labels")
    return QualityModel.fit(docs, labels.filter(~is_held_out(QUALITY_FOLDS)))


def tokens_with_digests(docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Return `doc_id`, `n_tokens`, SHA-256 digests of the ids and decoded bytes, and the `ids`."""
    tokens = BytePairCodec.from_file(ranks_path).round_trip(docs)
    return tokens.selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(packed, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
        "ids",
    )
