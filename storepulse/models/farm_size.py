"""Impute missing or invalid farm sizes for leads."""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.functions.cells import pushdown_barrier
from storepulse.models.lead_features import (
    created_before,
    valid_farm_size,
    build_feature_encoder,
    feature_tokens,
)
from storepulse.operators.skew import repartition_across_cores
from storepulse.storage.scratch import materialize

_FEATURE_COLUMNS = ("perfil_cliente", "interes_dron")
_REG_PARAM = 0.001
_MAX_ITERATIONS = 20

# Default estimate when the training set is empty.
FALLBACK_HECTARES = 1.0


def impute_hectares(leads: DataFrame, cutoff: date) -> DataFrame:
    """Train on leads with a known size created before `cutoff`, and predict the size of the rest.

    Sizes span orders of magnitude, so their logarithm is regressed on customer type, drone model of
    interest and crops. Leads with identical features are aggregated into one weighted row, which
    gives the same fit. Estimates are clipped to the range of sizes seen in training.
    """
    parsed_leads = leads.select(
        "lead_id",
        "creado",
        *_FEATURE_COLUMNS,
        "cultivos",
        pushdown_barrier(valid_farm_size().alias("hectareas")),
    )
    is_training = created_before(cutoff) & F.isnotnull("hectareas")
    scoring_leads = parsed_leads.filter(~is_training)
    profiles = (
        parsed_leads.filter(is_training)
        .groupBy(*_FEATURE_COLUMNS, "cultivos")
        .agg(
            F.expr("avg(ln(hectareas)) AS label"),
            F.expr("count(*) AS weight"),
            F.expr("min(hectareas) AS smallest"),
            F.expr("max(hectareas) AS largest"),
        )
    )
    repartitioned = repartition_across_cores(profiles, *_FEATURE_COLUMNS, "cultivos")
    training = materialize(
        repartitioned.withColumn("traits", feature_tokens(_FEATURE_COLUMNS))
    )
    min_size, max_size, min_label, max_label = training.agg(
        F.min("smallest"), F.max("largest"), F.min("label"), F.max("label")
    ).first()
    if min_size is None:
        return scoring_leads.select(
            "lead_id", "hectareas", F.lit(FALLBACK_HECTARES).alias("estimate")
        )

    if min_label == max_label:
        predictions = scoring_leads.withColumn("prediction", F.lit(min_label))
    else:
        regression = LinearRegression(
            weightCol="weight",
            regParam=_REG_PARAM,
            solver="l-bfgs",
            maxIter=_MAX_ITERATIONS,
        )
        model = Pipeline(stages=[build_feature_encoder(), regression]).fit(training)
        predictions = model.transform(
            scoring_leads.withColumn("traits", feature_tokens(_FEATURE_COLUMNS))
        )
    estimate = F.least(
        F.greatest(F.exp("prediction"), F.lit(min_size)), F.lit(max_size)
    )
    return predictions.select("lead_id", "hectareas", estimate.alias("estimate"))
