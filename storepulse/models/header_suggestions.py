"""Infer which column a renamed header maps to from its cell values.

Each cell has three features: its text, its shape, and its size (magnitude for numbers, length
otherwise). Naive Bayes learns per-column feature frequencies from earlier weeks' uploads. Files are
weighted equally so that one large zone doesn't dominate. A feature never seen in a column adds
nothing to its score, so the model is a sparse table applied with a join, and rare values don't need
to be pruned.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storepulse.functions import cells
from storepulse.functions.literals import nested_literal
from storepulse.operators.skew import join_lookup
from storepulse.sources.settings import HeaderMap
from storepulse.sources.uploads import READ_TASK_KEY, Uploads
from storepulse.storage.scratch import materialize, stage

_COLUMN_KEY = ["file_id", "position"]
_FEATURE_KEY = ["archivo", "trait"]
# Smoothing: the relative frequency assumed for a feature never seen in a column.
_UNSEEN_SHARE = 1e-4

# Cap on the features whose weights are broadcast, and the sampled rows each needs to qualify.
MAX_COMMON_TRAITS = 50_000
_SAMPLED_ROWS_PER_FEATURE = 10


def suggest_columns(uploads: Uploads, cutoff: date) -> DataFrame:
    """Return a `suggestion` for each non-empty column outside the training set.

    The model trains on mapped columns from weeks before `cutoff`. The output therefore covers all
    columns from later weeks, where `columna` is the ground truth, and unmapped ones from any week.
    Files missing a required column are included, since a renamed header is the usual cause.
    Predictions use only a file's name and cells. Sheets without training data get no suggestions.
    """
    profiles = stage(_profile_columns(uploads, cutoff), "profiles")
    columns = profiles.groupBy(
        *_COLUMN_KEY, "archivo", "encabezado", "columna", "teaches"
    )
    columns = columns.agg(F.sum("present_count").alias("present_count"))

    class_counts = materialize(
        columns.filter("teaches").groupBy("archivo", "columna").count()
    )
    weights = stage(
        _fit_feature_weights(profiles.filter("teaches"), class_counts), "weights"
    )
    scores = _join_feature_weights(profiles.filter("NOT teaches"), weights).groupBy(
        *_COLUMN_KEY, "candidate"
    )
    # Round so that floating-point summation order doesn't decide ties.
    scores = scores.agg(F.expr("round(sum(cells * weight), 6) AS score"))
    top_candidates = scores.groupBy(*_COLUMN_KEY).agg(
        F.expr("min(struct(-score, candidate)).candidate AS best")
    )
    fallbacks = class_counts.groupBy("archivo").agg(
        F.expr("min(struct(-count, columna)).columna AS usual")
    )
    scoring_columns = columns.filter("NOT teaches").drop("teaches")
    predictions = join_lookup(
        scoring_columns.join(top_candidates, _COLUMN_KEY, "left"),
        fallbacks,
        ["archivo"],
        "left",
    )
    return predictions.selectExpr(
        *scoring_columns.columns, "coalesce(best, usual) AS suggestion"
    )


def proposed_headers(suggestions: DataFrame, header_map: HeaderMap) -> DataFrame:
    """Propose header map entries for manual review: the most likely column per unmapped header.

    `uses` counts the columns with that header, and `agreement` is the fraction with that suggestion.
    """
    mapping = nested_literal(header_map.columns, "map<string, map<string, string>>")[
        F.col("archivo")
    ]
    required = nested_literal(header_map.required, "map<string, array<string>>")[
        F.col("archivo")
    ]
    unmapped = suggestions.filter(
        mapping[F.col("encabezado")].isNull() & F.isnotnull("suggestion")
    )
    votes = unmapped.groupBy("archivo", "encabezado", "suggestion").count()
    top_suggestions = votes.groupBy("archivo", "encabezado").agg(
        F.expr("min(struct(-count, suggestion)).suggestion AS columna"),
        F.expr("sum(count) AS uses"),
        F.expr("max(count) / sum(count) AS agreement"),
    )
    return top_suggestions.select(
        "archivo",
        "encabezado",
        "columna",
        F.array_contains(required, F.col("columna")).alias("requerida"),
        F.lit(True).alias("alterno"),
        "uses",
        "agreement",
    )


def _extract_cell_features(cell: str) -> Column:
    """Hash a non-empty cell's text, shape and log-scale size (three buckets per doubling)."""
    shape = F.regexp_replace(F.translate(cell, "012345678", "9" * 9), r"\p{L}++", "a")
    magnitude = F.floor(3 * F.log2(F.abs(cells.number(cell)) + 0.05))
    size = F.coalesce(2 * magnitude, 2 * F.floor(3 * F.log2(F.length(cell))) + 1)
    return F.array(
        *(
            F.xxhash64(F.lit(i), feature)
            for i, feature in enumerate((cell, shape, size))
        )
    )


def _profile_columns(uploads: Uploads, cutoff: date) -> DataFrame:
    """Return one row per file column and read task, with the cell count of each feature in `traits`.

    Cells are aggregated in the task that parses them, which avoids shuffling cells or features.
    """
    readable = uploads.select_readable()
    profile_key = (*READ_TASK_KEY, "position")
    value_counts = (
        readable.cells()
        .filter(cells.is_present("cell"))
        .groupBy(*profile_key, "cell")
        .count()
    )
    features = value_counts.select(
        *profile_key,
        "count",
        F.posexplode(_extract_cell_features("cell")).alias("kind", "trait"),
    )
    features = features.groupBy(*profile_key, "kind", "trait").agg(
        F.sum("count").alias("cells")
    )
    profiles = features.groupBy(*profile_key).agg(
        F.expr("sum(cells) FILTER (WHERE kind = 0) AS present_count"),
        F.expr("collect_list(struct(trait, cells)) AS traits"),
    )
    mapped_column = "bound[position - 1]"
    return profiles.join(
        readable.lanes().hint("shuffle_hash"), list(READ_TASK_KEY)
    ).selectExpr(
        *_COLUMN_KEY,
        "archivo",
        "headers[position - 1] AS encabezado",
        f"IF(array_position(bound, {mapped_column}) = position, {mapped_column}, NULL) AS columna",
        f"columna IS NOT NULL AND semana < DATE '{cutoff}' AS teaches",
        "lanes",
        "present_count",
        "traits",
    )


def _fit_feature_weights(training: DataFrame, class_counts: DataFrame) -> DataFrame:
    """Compute a `weight` per sheet, feature and `candidate` column in which the feature occurs."""
    column_total = F.sum("present_count").over(Window.partitionBy(*_COLUMN_KEY))
    split_profiles = training.filter("lanes > 1").withColumn(
        "present_count", column_total
    )
    features = (
        training.filter("lanes = 1")
        .unionByName(split_profiles)
        .select("*", F.inline("traits"))
    )
    shares = features.groupBy(*_FEATURE_KEY, "columna").agg(
        F.expr("sum(cells / present_count) AS shares")
    )
    return join_lookup(shares, class_counts, ["archivo", "columna"]).selectExpr(
        *_FEATURE_KEY,
        "columna AS candidate",
        f"log1p(shares / count / {_UNSEEN_SHARE}D) AS weight",
    )


def _join_feature_weights(profiles: DataFrame, weights: DataFrame) -> DataFrame:
    """Join each feature in `profiles` to its `weight` for each `candidate`.

    A few common features account for most matches. Their weights are broadcast so that those rows
    can be aggregated locally. Only the remaining features, which include no hot keys, are shuffled.
    Sampling affects only a feature's join strategy, never the result.
    """
    total_rows = profiles.agg(F.sum(F.size("traits"))).first()[0] or 1
    fraction = min(1.0, MAX_COMMON_TRAITS * _SAMPLED_ROWS_PER_FEATURE / total_rows)
    features = profiles.select(*_COLUMN_KEY, "archivo", F.inline("traits"))
    sample_counts = features.sample(fraction, seed=0).groupBy(*_FEATURE_KEY).count()
    hot_keys = sample_counts.filter(f"count >= {_SAMPLED_ROWS_PER_FEATURE}").select(
        *_FEATURE_KEY
    )
    hot_keys = F.broadcast(materialize(hot_keys))
    broadcast_joined = features.join(
        F.broadcast(weights.join(hot_keys, _FEATURE_KEY, "left_semi")), _FEATURE_KEY
    )
    rare_features = features.join(hot_keys, _FEATURE_KEY, "left_anti")
    # Force a sort-merge join, or Spark might broadcast one side based on its compressed size.
    return broadcast_joined.unionByName(
        rare_features.join(weights.hint("merge"), _FEATURE_KEY)
    )
