"""Synthetic test documents with generated words and deliberate edge cases."""

from random import Random

import pyarrow as pa
from pyspark.sql import functions as F

# Column names that collide with those the operators use internally.
CONFLICTING_COLUMNS = """
    row score label terms fingerprint first component_id id_key text_key spans found size shard slot
    unit node lane position carried count word tokens ids item_id parts rare anchor high low wanted
""".split() + ["odd.name, quoted"]

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu ña él ös".split()


def generate_text(seed, n_words):
    rng = Random(seed)
    word_syllables = (
        rng.choices(_SYLLABLES, k=rng.randint(1, 4)) for _ in range(n_words)
    )
    return " ".join(map("".join, word_syllables))


LONG_TEXT = generate_text("long", 180_000)

EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\x0b\x0c\r "),
    (4, "One"),
    (5, "Two\xa0joined WORDS\x00 \x1c"),
    (6, "ÀÉ İß 😀 漢字 e\u0301\u2028 <|endoftext|>"),
    (7, generate_text(7, 120)),
    (7, generate_text(7, 120)),
    (7, generate_text(8, 120)),
    (None, generate_text(7, 120)),
    (None, generate_text(9, 70)),
    (None, None),
    (-(2**63), generate_text(10, 60)),
    (2**63 - 1, generate_text(10, 60).replace(" ", "\n ")),
    (11, "again " * 3_000),
    (12, "again " * 200),
    (13, "x" * 50_000),
    (14, LONG_TEXT),
]


def make_documents_df(spark, rows):
    """Build a DataFrame of (doc_id, text) rows plus partly null metadata and conflicting columns."""
    table = pa.table(
        {
            "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
            "text": pa.array([text for _, text in rows], pa.string()),
        }
    )
    metadata = {
        "lang": F.expr("array('en', 'fr', NULL)[pmod(hash(doc_id), 3)]"),
        "source": F.expr(
            "array('hot', 'hot', 'a', 'b', NULL)[pmod(hash(doc_id, 1), 5)]"
        ),
        "n_chars": F.expr("bigint(length(text))"),
    }
    extra_columns = {name: F.lit("clash") for name in CONFLICTING_COLUMNS}
    return (
        spark.createDataFrame(table).coalesce(3).withColumns(metadata | extra_columns)
    )
