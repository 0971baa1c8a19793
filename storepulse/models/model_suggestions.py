"""Recommend drone models for leads."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storepulse.functions import cells
from storepulse.models.lead_features import created_before, size_band
from storepulse.operators.cleaning import texts
from storepulse.operators.skew import join_lookup
from storepulse.storage.scratch import materialize

# Peer group keys, from most specific to global. Size-based keys require a known farm size.
_PEER_GROUPS = (
    "IF(size_band IS NULL, NULL, xxhash64(1, size_band, perfil_cliente))",
    "IF(size_band IS NULL, NULL, xxhash64(2, size_band))",
    "xxhash64(3, perfil_cliente, 3, crops)",
    "xxhash64(4, perfil_cliente, 4, get(crops, 0))",
    "xxhash64(5, perfil_cliente)",
    "0L",
)
_MIN_PEERS = 30


def suggest_models(leads: DataFrame, cutoff: date, count: int = 3) -> DataFrame:
    """Recommend the `count` models most requested by similar farms for each non-training lead.

    Training leads are those created before `cutoff` that specify a model. Peers are matched on farm
    size first, then customer type. If the size is unknown, matching falls back to the crop list,
    then the main crop. Recommendations are computed once per distinct profile and joined to leads.
    """
    lead_features = leads.select(
        "lead_id",
        *texts("interes_dron", "perfil_cliente"),
        size_band(3).alias("size_band"),
        cells.choices("cultivos").alias("crops"),
        (created_before(cutoff) & cells.is_present("interes_dron")).alias(
            "is_training"
        ),
    ).withColumn("groups", F.expr(f"array({', '.join(_PEER_GROUPS)})"))
    top_models = _rank_models_by_peer_group(lead_features.filter("is_training"), count)

    scoring_leads = lead_features.filter("NOT is_training").withColumn(
        "profile", F.xxhash64("groups")
    )
    profiles = scoring_leads.select("profile", "groups").distinct()
    profile_groups = materialize(
        profiles.selectExpr("profile", "posexplode(groups) AS (width, peers)")
    )
    models_by_specificity = (
        "flatten(sort_array(collect_list(struct(width, models))).models)"
    )
    recommendations = (
        join_lookup(profile_groups, top_models, ["peers"])
        .groupBy("profile")
        .agg(
            F.expr(
                f"slice(array_distinct({models_by_specificity}), 1, {count}) AS offer"
            )
        )
    )
    return join_lookup(scoring_leads, recommendations, ["profile"], "left").selectExpr(
        "lead_id", "interes_dron", "coalesce(offer, array()) AS suggestions"
    )


def _rank_models_by_peer_group(training: DataFrame, count: int) -> DataFrame:
    """Return the top `count` models, most requested first, for each peer group with enough leads."""
    request_counts = materialize(
        training.selectExpr("interes_dron", "explode(groups) AS peers")
        .filter("peers IS NOT NULL")
        .groupBy("peers", "interes_dron")
        .agg(F.expr("count(*) AS votes"))
    )
    eligible_groups = (
        request_counts.groupBy("peers")
        .agg(F.expr("sum(votes) AS voters"))
        .filter(f"voters >= {_MIN_PEERS} OR peers = {_PEER_GROUPS[-1]}")
    )
    rank_window = Window.partitionBy("peers").orderBy(F.desc("votes"), "interes_dron")
    return (
        request_counts.withColumn("place", F.row_number().over(rank_window))
        .filter(f"place <= {count}")
        .groupBy("peers")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(place, interes_dron))).interes_dron AS models"
            )
        )
        .join(eligible_groups, "peers", "left_semi")
    )
