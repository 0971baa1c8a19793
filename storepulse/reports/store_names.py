"""Correct misspelt store names, which split a store's metrics because joins match exact strings."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.functions import cells
from storepulse.functions.names import folded
from storepulse.operators.ordered import OrderedGroups
from storepulse.operators.skew import join_lookup, repartition_across_cores, union_all
from storepulse.storage.scratch import materialize

# Tags for a known name's join keys. Substitution keys use the 1-based character position instead.
_WHOLE_NAME, _SHORTENED_NAME = 0, -1


def _with_normalized_name(names: DataFrame) -> DataFrame:
    return materialize(names.withColumn("folded", folded("tienda")))


def find_name_variants(sheets: Iterable[DataFrame]) -> DataFrame:
    """Map spellings that differ only in case, accents or whitespace to the most frequent one."""
    all_names = union_all(df.select("tienda") for df in sheets).filter(
        cells.is_present("tienda")
    )
    name_counts = all_names.groupBy("tienda").agg(F.expr("count(*) AS row_count"))
    spellings = _with_normalized_name(name_counts)
    groups = spellings.groupBy("folded").agg(
        F.expr("min_by(tienda, struct(-row_count, tienda)) AS canonical"),
        F.expr("count(*) AS spellings"),
    )
    variants = join_lookup(spellings, groups.filter("spellings > 1"), ["folded"])
    return variants.select("tienda", "folded", "canonical", "row_count")


def _keys(names: DataFrame, id_col: str, tags_sql: str) -> DataFrame:
    """Generate join keys by deleting the character at each `position` of the `folded` name.

    Position 0 keeps the full name. Each variant is hashed to 128 bits and emitted once per element
    of the SQL array `tags_sql`.
    """
    deletion_sql = (
        "IF(position = 0, folded, overlay(folded, '', position, 1)) AS shortened"
    )
    return (
        repartition_across_cores(names.select(id_col, "folded"), id_col)
        .selectExpr("*", "explode(sequence(0, length(folded))) AS position")
        .selectExpr(id_col, "position", deletion_sql)
        .selectExpr(
            "*", "xxhash64(1, shortened) AS high", "xxhash64(2, shortened) AS low"
        )
        .selectExpr(id_col, "position", "high", "low", f"explode({tags_sql}) AS tag")
    )


def fuzzy_match_names(results: DataFrame, others: Iterable[DataFrame]) -> DataFrame:
    """Match store names in `others` but not in `results` to a known name within edit distance 1.

    Uses symmetric deletion to avoid pairwise comparisons. Two names are within one edit if and only
    if they are equal, or become equal after deleting the same position from both or one character
    from either. Each name emits its deletion variants as join keys and each key keeps only its best
    known name, so the lookup is an equi-join whose size is linear in the total length of the names.
    """
    all_names = union_all(
        [
            results.selectExpr("tienda", "true AS is_known"),
            *(df.select("tienda") for df in others),
        ]
    )
    name_counts = (
        all_names.filter(cells.is_present("tienda"))
        .groupBy("tienda")
        .agg(F.expr("-count(is_known) AS rarity"), F.expr("count(*) AS row_count"))
    )
    names = _with_normalized_name(name_counts)
    # Names can be long, so the key rows identify them by rank or hash.
    by_preference = OrderedGroups.of(
        names.filter("rarity < 0"), [], ["rarity", "tienda"]
    )
    known = by_preference.numbered("preference").result()
    unknown = names.filter("rarity = 0").selectExpr(
        "*", "unhex(sha(tienda)) AS name_hash"
    )

    known_tags = (
        f"IF(position = 0, array({_WHOLE_NAME}), array(position, {_SHORTENED_NAME}))"
    )
    lookup_tags = f"array({_WHOLE_NAME}, IF(position = 0, {_SHORTENED_NAME}, position))"
    distance = f"IF(position = 0 AND tag = {_WHOLE_NAME}, 0, 1) AS distance"
    join_keys = ["high", "low", "tag"]
    candidates = _keys(known, "preference", known_tags).groupBy(*join_keys)
    best_matches = (
        _keys(unknown, "name_hash", lookup_tags)
        # Force a sort-merge join: Spark uses pre-explode size estimates and might broadcast a side.
        .hint("merge")
        .join(candidates.agg(F.expr("min(preference) AS preference")), join_keys)
        .groupBy("name_hash")
        .agg(F.expr(f"min(struct({distance}, preference)) AS best"))
        .select("name_hash", "best.*")
        .join(known.selectExpr("preference", "tienda AS suggestion"), "preference")
    )
    matched = unknown.join(best_matches, "name_hash", "left")
    return matched.select("tienda", "row_count", "suggestion", "distance")


def build_name_corrections(matches: DataFrame, variants: DataFrame) -> DataFrame:
    """Build a lookup from each unknown or variant `tienda` to its `intended` name.

    Applies the suggestion from `fuzzy_match_names`, if any, then takes the most frequent spelling.
    This merges a store's spellings even if it never reported results.
    """
    spellings = variants.select("tienda", "canonical")
    suggested = matches.join(spellings, "tienda", "full").selectExpr(
        "tienda AS typed", "coalesce(suggestion, tienda) AS tienda"
    )
    return join_lookup(
        materialize(suggested), spellings, ["tienda"], "left"
    ).selectExpr("typed AS tienda", "coalesce(canonical, tienda) AS intended")


def apply_name_corrections(df: DataFrame, corrections: DataFrame) -> DataFrame:
    """Replace the store names in a raw sheet using the lookup from `build_name_corrections`."""
    joined = join_lookup(df, corrections, ["tienda"], "left")
    return joined.withColumn("tienda", F.coalesce("intended", "tienda")).select(
        *df.columns
    )
