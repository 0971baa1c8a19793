"""Feature engineering shared by the lead models."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column
from pyspark.sql import functions as F

from storepulse.functions import cells

# Number of feature hashing buckets, which keeps model size independent of the data.
NUM_FEATURES = 1 << 16


def created_before(cutoff: date) -> Column:
    """Return whether a lead was created before `cutoff`, or false if its creation date is null."""
    return F.expr(f"(creado < TIMESTAMP_NTZ '{cutoff.isoformat()}') IS TRUE")


def valid_farm_size() -> Column:
    """Return the farm size if it is a positive number, otherwise null."""
    size = cells.number("hectareas")
    return F.when(size > 0, size)


def size_band(bands_per_doubling: int) -> Column:
    """Bucket the farm size into integer bands on a log scale. Null if the size is unknown."""
    return F.floor(F.log2(cells.number("hectareas")) * bands_per_doubling)


def feature_tokens(columns: Sequence[str]) -> Column:
    """Build an array of `name=value` tokens, one for each of `columns` and one for each crop.

    The first crop is the main crop and gets its own prefix.
    """
    column_tokens = (
        F.concat_ws("=", F.lit(name), cells.text(name)) for name in columns
    )
    crop_tokens = F.transform(
        cells.choices("cultivos"),
        lambda crop, index: F.concat(
            F.when(index == 0, "main_crop=").otherwise("crop="), crop
        ),
    )
    return F.concat(F.array(*column_tokens), crop_tokens)


def build_feature_encoder() -> HashingTF:
    """Build an encoder that hashes the tokens in `traits` into a sparse `features` vector."""
    return HashingTF(
        inputCol="traits", outputCol="features", numFeatures=NUM_FEATURES, binary=True
    )
