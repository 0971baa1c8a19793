"""Predict the probability that a lead converts to a sale."""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.functions import cells
from storepulse.models.lead_features import (
    created_before,
    size_band,
    build_feature_encoder,
    feature_tokens,
)
from storepulse.operators.cleaning import labels
from storepulse.operators.funnel import WON, is_approved
from storepulse.operators.skew import join_lookup, repartition_across_cores
from storepulse.storage.scratch import materialize

_FEATURE_COLUMNS = (
    "perfil_cliente",
    "interes_dron",
    "tipo_pago",
    "procedencia_cliente",
    "size_band",
)
_REG_PARAM = 0.002
_MAX_ITERATIONS = 15

# Prior strength: a store's history gets 50% weight at this many sales expected at the network rate.
_STORE_PRIOR_SALES = 4.0


def win_scores(leads: DataFrame, cutoff: date) -> DataFrame:
    """Train on approved leads created before `cutoff`, and score the later ones from 0 to 1.

    A logistic regression predicts odds from the lead's features, which are then multiplied by the
    store's smoothed win rate relative to the network. The number of stores grows with the network,
    so store factors are joined from a lookup table instead of fitted as coefficients. Leads with
    identical features and labels are aggregated into one weighted training row.
    """
    labelled_leads = (
        leads.filter(is_approved() & cells.is_present("estado") & F.isnotnull("creado"))
        .withColumns({"won": F.expr(f"estado = '{WON}'"), "size_band": size_band(1)})
        .select(
            "lead_id", "won", "creado", *labels("tienda"), *_FEATURE_COLUMNS, "cultivos"
        )
    )
    training_leads = labelled_leads.filter(created_before(cutoff))
    scoring_leads = labelled_leads.filter(~created_before(cutoff))
    profiles = training_leads.groupBy("won", *_FEATURE_COLUMNS, "cultivos").agg(
        F.expr("count(*) AS weight")
    )
    training = materialize(
        repartition_across_cores(profiles, *_FEATURE_COLUMNS, "cultivos").select(
            F.expr("double(won) AS label"),
            "weight",
            feature_tokens(_FEATURE_COLUMNS).alias("traits"),
        )
    )
    win_rate = training.agg(F.expr("sum(label * weight) / sum(weight)")).first()[0]
    if win_rate in (None, 0.0, 1.0):
        constant_score = F.lit(0.5 if win_rate is None else win_rate)
        return scoring_leads.select("lead_id", "won", constant_score.alias("score"))

    regression = LogisticRegression(
        weightCol="weight", regParam=_REG_PARAM, maxIter=_MAX_ITERATIONS
    )
    model = Pipeline(stages=[build_feature_encoder(), regression]).fit(training)
    prior = _STORE_PRIOR_SALES
    store_factors = training_leads.groupBy("tienda").agg(
        F.expr(
            f"(count_if(won) + {prior}D) / (count(*) * {win_rate}D + {prior}D) AS factor"
        )
    )
    with_factors = join_lookup(scoring_leads, store_factors, ["tienda"], "left")
    return (
        model.transform(
            with_factors.withColumn("traits", feature_tokens(_FEATURE_COLUMNS))
        )
        .withColumn("chance", vector_to_array("probability")[1])
        .selectExpr("*", "chance * coalesce(factor, 1D) AS raised")
        .selectExpr("lead_id", "won", "raised / (raised + (1 - chance)) AS score")
    )
