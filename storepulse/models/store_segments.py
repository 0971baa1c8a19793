"""Cluster stores by the crops their prospects grow."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.functions import cells
from storepulse.operators.skew import join_lookup
from storepulse.session import run_concurrently
from storepulse.storage.scratch import materialize

# Clustering runs on a random projection that uses each crop's hash bits as its vector. This roughly
# preserves distances between crop mixes (Achlioptas, 2003), regardless of the number of crops.
_HASH_BITS = 64

# K-means can converge to a poor local optimum, so keep the best of several initialisations.
_SEEDS = (1, 2, 3)


def segment_stores(
    leads: DataFrame, segments: int = 6, min_mentions: int = 10
) -> DataFrame:
    """Cluster the stores with enough crop mentions by each crop's share of those mentions.

    `distance` is the squared Euclidean distance, over all crops, to the segment centroid.
    """
    lead_counts = (
        leads.filter(cells.is_present("tienda")).groupBy("tienda", "cultivos").count()
    )
    mentions = materialize(
        lead_counts.withColumn("crop", F.explode(cells.choices("cultivos")))
        .groupBy("tienda", "crop")
        .agg(F.expr("sum(count) AS times"))
    )
    stores = _assign_clusters(
        materialize(_compute_crop_shares(mentions, min_mentions)), segments
    )
    return _with_distances(materialize(stores), mentions)


def _compute_crop_shares(mentions: DataFrame, min_mentions: int) -> DataFrame:
    projected_shares = ", ".join(
        f"sum(times * getbit(bits, {bit})) / sum(times)" for bit in range(_HASH_BITS)
    )
    return (
        mentions.withColumn("bits", F.xxhash64("crop"))
        .groupBy("tienda")
        .agg(
            F.expr("sum(times) AS mentions"),
            F.expr(f"array({projected_shares}) AS mix"),
        )
        .filter(f"mentions >= {min_mentions}")
        # K-means initialisation depends on row order, so sort to make runs reproducible.
        .sortWithinPartitions("tienda")
        .select("tienda", "mentions", array_to_vector("mix").alias("features"))
    )


def _assign_clusters(store_features: DataFrame, segments: int) -> DataFrame:
    if store_features.isEmpty():
        return store_features.selectExpr("tienda", "mentions", "0 AS segment")

    def fit(seed: int) -> KMeansModel:
        # The default block solver fails if there are fewer distinct feature vectors than segments.
        return KMeans(k=segments, seed=seed, solver="row", predictionCol="segment").fit(
            store_features
        )

    models = run_concurrently(store_features.sparkSession, fit, _SEEDS)
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(store_features).drop("features")


def _with_distances(stores: DataFrame, mentions: DataFrame) -> DataFrame:
    """Add the squared distance: |centre|^2 + sum(share * (share - 2 * centre)) over a store's crops."""
    shares = materialize(
        join_lookup(mentions, stores, ["tienda"]).selectExpr(
            "*", "times / mentions AS share"
        )
    )
    # Both broadcast tables have one row per segment.
    segment_sizes = F.broadcast(
        stores.groupBy("segment").agg(F.expr("count(*) AS stores"))
    )
    centroids = (
        shares.groupBy("segment", "crop")
        .agg(F.expr("sum(share) AS total"))
        .join(segment_sizes, "segment")
        .selectExpr("segment", "crop", "total / stores AS centre")
    )
    squared_norms = F.broadcast(
        centroids.groupBy("segment").agg(F.expr("sum(centre * centre) AS norm"))
    )
    return (
        join_lookup(shares, centroids, ["segment", "crop"])
        .groupBy("tienda", "mentions", "segment")
        .agg(F.expr("sum(share * (share - 2 * centre)) AS overlap"))
        .join(squared_norms, "segment")
        .selectExpr(
            "tienda", "mentions", "segment", "greatest(norm + overlap, 0D) AS distance"
        )
    )
