"""Row keys and holdout splits for documents whose ids may be null or duplicated."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ROW_KEY = ["id_key", "text_key"]


def row_key() -> list[Column]:
    """Return the two non-null `ROW_KEY` columns. Rows with the same id and text share a key."""
    return [
        F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("id_key"),
        F.xxhash64(F.isnull("doc_id"), "text").alias("text_key"),
    ]


def is_held_out(num_folds: int) -> Column:
    """Return whether a document is in the one fold of `num_folds` excluded from training.

    The fold is derived from a checksum of the id, so it is deterministic across runs and tables.
    Rows with a null id are never held out.
    """
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(1)
