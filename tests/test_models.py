"""Tests that compare each model with a reference solution or a baseline on held-out data."""

import math
import random
from collections import Counter, defaultdict
from datetime import datetime
from itertools import groupby, pairwise

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from storepulse.models.barrier_themes import NO_THEME, extract_barrier_themes
from storepulse.models.farm_size import FALLBACK_HECTARES, impute_hectares
from storepulse.models.kpi_weights import TERMS, fit_kpi_weights
from storepulse.models.lead_scoring import win_scores
from storepulse.models.model_suggestions import suggest_models
from storepulse.models.sales_forecast import forecast_sales
from storepulse.models.stage_chain import compute_win_probabilities
from storepulse.models.store_segments import segment_stores
from storepulse.operators.cleaning import clean_results
from storepulse.operators.skew import union_all
from storepulse.plans import predictions
from storepulse.plans.defaults import TRAINING_CUTOFF
from storepulse.plans.plain_sql import load_sql
from storepulse.reports.reps import ACTIVITY_GOALS
from storepulse.sources.sheets import LEADS
from storepulse.sources.tables import Tables
from tests.support import by_hand
from tests.support.compare import (
    assert_same_rows,
    read_table,
    records,
    run_sql,
    to_tuples,
)
from tests.support.made_up import make_df

CUTOFF = datetime(2026, 7, 1)
EARLY = datetime(2026, 6, 30, 23, 59)
LATE = CUTOFF


@pytest.fixture(params=["odd_folder", "medium_folder", "empty_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def is_realistic(folder, medium_folder):
    """Return True for the sample dataset, which has learnable signal; the edge-case rows are random."""
    return folder == medium_folder


def is_older(lead):
    return lead["creado"] is not None and lead["creado"] < CUTOFF


def reference_absorption_probabilities(transitions):
    """Compute absorption probabilities by raising each store's transition matrix to a high power."""
    expected = {}
    for store in {store for store, _, _ in transitions}:
        store_transitions = {
            (a, b): n for (s, a, b), n in transitions.items() if s == store
        }
        stages = sorted(
            {stage for transition in store_transitions for stage in transition}
            | {"Ventas"}
        )
        counts = np.array(
            [[store_transitions.get((a, b), 0) for b in stages] for a in stages]
        )
        won_index = stages.index("Ventas")
        transition_matrix = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
        transition_matrix[won_index, won_index] = 1
        win_probabilities = np.linalg.matrix_power(transition_matrix, 2**20)[
            :, won_index
        ]
        stage_stats = zip(stages, counts.sum(axis=1), win_probabilities)
        expected |= {
            (store, stage): (n, probability)
            for stage, n, probability in stage_stats
            if n
        }
    return expected


def assert_absorption_probabilities(actual_df, transitions):
    expected = reference_absorption_probabilities(transitions)
    rows = to_tuples(actual_df)
    assert sorted(row[:2] for row in rows) == sorted(expected)
    for store, stage, count, probability in rows:
        assert (count, probability) == pytest.approx(
            expected[store, stage], rel=1e-9, abs=0
        )


def test_stage_win_probability(spark, folder):
    valid_edits = {
        (e["lead_id"], e["editado"], e["edit_id"], e["tienda"], e["estado"])
        for e in read_table(folder, "lead_edits")
        if not e["borrado"] and by_hand.text(e["tienda"]) and by_hand.text(e["estado"])
    }
    transitions = Counter(
        (a[3], a[4], b[4])
        for _, edits in groupby(sorted(valid_edits), key=lambda edit: edit[0])
        for a, b in pairwise(edits)
        if a[4] not in (b[4], "Ventas", "Perdido")
    )
    assert_absorption_probabilities(
        predictions.stage_win_probability(spark, folder), transitions
    )


@pytest.mark.parametrize("max_dense_stages", [100, 3])
def test_markov_chains_with_cycles_and_many_stages(spark, max_dense_stages):
    rng = random.Random(0)
    transitions = Counter({("hub", "CRM", "Ventas"): 2, ("hub", "CRM", "loop 0"): 1})
    for n in range(30):
        transitions["hub", "CRM", f"typo {n}"] += 1
        transitions[
            "hub", f"typo {n}", rng.choice(["CRM", "CRM", "Ventas", f"end {n}"])
        ] += (n + 1)
    transitions += Counter(("hub", f"loop {n}", f"loop {1 - n}") for n in range(2))
    transitions += Counter(
        ("line", f"{n}", f"{n + step}") for n in range(7) for step in (-1, 1)
    )
    transitions += Counter([("line", "7", "Ventas"), ("small", "CRM", "Perdido")])
    schema = "tienda string, estado string, next_stage string, moves long"
    df = spark.createDataFrame(
        [(*transition, n) for transition, n in transitions.items()], schema
    )
    assert_absorption_probabilities(
        compute_win_probabilities(df, max_dense_stages), transitions
    )


def test_win_probabilities_with_skewed_stage(spark, hot_keys):
    transitions = Counter({("hub", "CRM", "Ventas"): 2})
    for n in range(12):
        transitions["hub", "CRM", f"typo {n}"] += 1
        transitions["hub", f"typo {n}", "CRM"] += 2
        transitions["hub", f"typo {n}", "Ventas"] += n + 1
        transitions["hub", f"typo {n}", f"end {n}"] += 3
    schema = "tienda string, estado string, next_stage string, moves long"
    df = spark.createDataFrame(
        [(*transition, n) for transition, n in transitions.items()], schema
    )
    assert_absorption_probabilities(
        compute_win_probabilities(df, max_dense_stages=3), transitions
    )


def test_kpi_weights_match_least_squares(spark, folder):
    design_matrix, kpis = [], []
    for raw in read_table(folder, "rep_kpis"):
        row = {
            n: by_hand.number(raw[n])
            for n in ("kpi", *TERMS[1:], *ACTIVITY_GOALS.values())
        }
        if None not in row.values() and all(
            row[goal] > 0 for goal in ACTIVITY_GOALS.values()
        ):
            attainment = [
                min(row[activity] / row[goal], 1)
                for activity, goal in ACTIVITY_GOALS.items()
            ]
            design_matrix.append([1, row["academy"], *attainment])
            kpis.append(row["kpi"])
    expected = [(term, None, 0, None) for term in TERMS]
    if kpis:
        weights, (sum_squared_errors,), *_ = np.linalg.lstsq(design_matrix, kpis)
        rmse = pytest.approx(math.sqrt(sum_squared_errors / len(kpis)), rel=1e-9)
        approx_weights = (pytest.approx(weight, rel=1e-9) for weight in weights)
        expected = [
            (term, weight, len(kpis), rmse)
            for term, weight in zip(TERMS, approx_weights)
        ]
    assert to_tuples(predictions.kpi_weights(spark, folder)) == expected


def make_kpis_df(spark, count, **overrides):
    rng = random.Random(0)
    rows = [{name: rng.randrange(9) for name in TERMS[1:]} for _ in range(count)]
    for row in rows:
        row |= dict.fromkeys(ACTIVITY_GOALS.values(), 10)
        row |= {name: override(row) for name, override in overrides.items()}
        row["kpi"] = 0.25 + 0.5 * row["demos"] / 10
    return make_df(
        spark, "rep_kpis", [{n: str(v) for n, v in row.items()} for row in rows]
    )


def test_kpi_weights_recover_exact_coefficients(spark):
    rows = records(fit_kpi_weights(make_kpis_df(spark, 40)))
    assert [row["weight"] for row in rows] == pytest.approx(
        [0.25, 0, 0.5, 0, 0, 0], abs=1e-12
    )
    assert rows[0]["rmse"] < 1e-12


@pytest.mark.parametrize(
    "count, overrides",
    [
        (5, {}),
        (40, {"academy": lambda row: 0.1}),
        (40, {"ventas": lambda row: 12}),
        (40, {"academy": lambda row: row["reus"] + 3 * row["ventas"]}),
    ],
)
def test_kpi_weights_are_null_when_rank_deficient(spark, count, overrides):
    weights_df = fit_kpi_weights(make_kpis_df(spark, count, **overrides))
    assert to_tuples(weights_df) == [(term, None, count, None) for term in TERMS]


def area_under_curve(scores, outcomes):
    ranks = pd.Series(scores).rank()
    is_won = np.array(outcomes)
    return (ranks[is_won].mean() - (is_won.sum() + 1) / 2) / (~is_won).sum()


def test_win_scores_beat_channel_baseline(spark, folder, is_realistic):
    leads = read_table(folder, "crm_leads")
    labeled = [
        x
        for x in leads
        if x["aprobacion"] == "AUTORIZADO" and by_hand.text(x["estado"])
    ]
    holdout = [lead for lead in labeled if lead["creado"] and not is_older(lead)]
    rows = to_tuples(predictions.lead_win_scores(spark, folder))
    outcomes = [(lead["lead_id"], lead["estado"] == "Ventas") for lead in holdout]
    assert_same_rows([row[:2] for row in rows], outcomes)
    assert all(0 <= score <= 1 for _, _, score in rows)
    if is_realistic:
        channel_outcomes = defaultdict(list)
        for lead in filter(is_older, labeled):
            channel_outcomes[by_hand.text(lead["procedencia_cliente"])].append(
                lead["estado"] == "Ventas"
            )
        win_rates = {
            channel: np.mean(outcomes) for channel, outcomes in channel_outcomes.items()
        }
        baseline_scores = [
            win_rates[by_hand.text(lead["procedencia_cliente"])] for lead in holdout
        ]
        baseline_auc = area_under_curve(
            baseline_scores, [is_won for _, is_won in outcomes]
        )
        assert (
            area_under_curve([r[2] for r in rows], [r[1] for r in rows])
            >= baseline_auc + 0.02
        )


def test_imputed_hectares_beat_median_baseline(spark, folder, is_realistic):
    leads = read_table(folder, "crm_leads")
    for lead in leads:
        lead["size"] = max(by_hand.number(lead["hectareas"]) or 0, 0) or None
    expected = [
        (x["lead_id"], x["size"]) for x in leads if not (x["size"] and is_older(x))
    ]
    rows = to_tuples(predictions.hectares_imputation(spark, folder))
    assert_same_rows([row[:2] for row in rows], expected)
    assert all(0 < estimate < math.inf for _, _, estimate in rows)
    if is_realistic:
        median = np.median(
            [lead["size"] for lead in leads if lead["size"] and is_older(lead)]
        )
        log_sizes, log_estimates = np.log([row[1:] for row in rows if row[1]]).T
        assert (
            np.abs(log_estimates - log_sizes).mean()
            <= 0.7 * np.abs(np.log(median) - log_sizes).mean()
        )


def test_suggestions_beat_popularity_baseline(spark, folder, is_realistic):
    leads = [
        (x, by_hand.text(x["interes_dron"])) for x in read_table(folder, "crm_leads")
    ]
    label_counts = Counter(model for lead, model in leads if model and is_older(lead))
    expected = [
        (lead["lead_id"], model)
        for lead, model in leads
        if not (model and is_older(lead))
    ]
    rows = to_tuples(predictions.drone_model_suggestions(spark, folder))
    assert_same_rows([row[:2] for row in rows], expected)
    assert all(
        len(set(suggestions) & set(label_counts)) == len(suggestions) == 3
        for _, _, suggestions in rows
    )
    if is_realistic:
        top_models = dict(label_counts.most_common(3))
        gains = [
            (model in suggestions) - (model in top_models)
            for _, model, suggestions in rows
            if model
        ]
        assert np.mean(gains) >= 0.15


@pytest.mark.parametrize(
    "model, answer, changed_to, prediction",
    [
        (win_scores, "estado", "Ventas", "round(score, 6)"),
        (impute_hectares, "hectareas", "999", "round(estimate, 6)"),
        (suggest_models, "interes_dron", "Otro modelo", "suggestions"),
    ],
)
def test_holdout_labels_do_not_leak_into_predictions(
    spark, small_folder, model, answer, changed_to, prediction
):
    leads_df = Tables(spark, small_folder).leads.where("estado IN ('CRM', 'Ventas')")
    modified_label = F.expr(
        f"IF(creado >= TIMESTAMP_NTZ '{CUTOFF}', '{changed_to}', {answer})"
    )
    before_df, after_df = (
        model(df, TRAINING_CUTOFF).selectExpr("lead_id", prediction)
        for df in (leads_df, leads_df.withColumn(answer, modified_label))
    )
    assert_same_rows(after_df, before_df)


@pytest.mark.parametrize("has_example", [False, True])
def test_lead_models_with_zero_or_one_training_example(spark, has_example):
    attributes = {
        "aprobacion": "AUTORIZADO",
        "estado": "CRM",
        "hectareas": "8",
        "interes_dron": "X",
    }
    rows = [
        {"lead_id": 1, "creado": LATE, **attributes},
        {"lead_id": 2, "creado": EARLY, **attributes},
    ]
    leads_df = make_df(spark, "crm_leads", rows[: 1 + has_example])
    score, hectares, suggestions = (
        (0.0, 8.0, ["X"]) if has_example else (0.5, FALLBACK_HECTARES, [])
    )
    assert to_tuples(win_scores(leads_df, TRAINING_CUTOFF)) == [(1, False, score)]
    assert to_tuples(impute_hectares(leads_df, TRAINING_CUTOFF)) == [(1, 8.0, hectares)]
    assert to_tuples(suggest_models(leads_df, TRAINING_CUTOFF)) == [
        (1, "X", suggestions)
    ]


def test_forecasts_beat_last_month_baseline(spark, folder, is_realistic):
    months = run_sql(load_sql("target_attainment"), folder)
    sales = {
        (m["tienda"], m["month_number"]): m["ventas"]
        for m in months
        if m["anio"] == 2026
    }
    last_sales = {
        store: sold for (store, month), sold in sorted(sales.items()) if month <= 7
    }
    rows = to_tuples(predictions.store_sales_forecast(spark, folder))
    expected = [
        (store, 2026, m, sales.get((store, m)))
        for store in last_sales
        for m in (8, 9, 10)
    ]
    assert_same_rows([row[:4] for row in rows], expected)
    assert all(0 <= row[4] < math.inf for row in rows)
    if is_realistic:
        errors = [
            (abs(f - a), abs(last_sales[s] - a))
            for s, _, _, a, f in rows
            if a is not None
        ]
        model_mae, baseline_mae = np.mean(errors, axis=0)
        assert model_mae < 0.9 * baseline_mae


def test_forecasts_ignore_future_months_and_cross_year_boundary(spark, small_folder):
    results_df = clean_results(Tables(spark, small_folder).results)
    history_df = results_df.where("anio < 2026 AND mes != 'Diciembre'")
    forecast_dfs = [
        forecast_sales(df, 2025, 11).drop("actual") for df in (results_df, history_df)
    ]
    assert_same_rows(*forecast_dfs)
    assert {row[1:3] for row in to_tuples(forecast_dfs[0])} == {
        (2025, 12),
        (2026, 1),
        (2026, 2),
    }


def test_forecasts_handle_extreme_sales_values(spark):
    sales = {"Norte": "1e308", "Sur": "1e308", "Este": "4e15", "Oeste": "3"}
    rows = [
        dict(tienda=s, anio="2026", mes="Julio", ventas=sold)
        for s, sold in sales.items()
    ]
    forecast_df = forecast_sales(
        clean_results(make_df(spark, "store_results", rows)), 2026, 7, 1
    )
    expected = {store: float(sold) for store, sold in sales.items()}
    assert dict(to_tuples(forecast_df.select("tienda", "forecast"))) == pytest.approx(
        expected
    )


def assert_segments(segments_df, leads):
    """Check mention counts and distances, and return the within-segment share of total variance."""
    mentions = [
        (x["tienda"], crop) for x in leads for crop in by_hand.choices(x["cultivos"])
    ]
    mentions = [mention for mention in mentions if by_hand.text(mention[0])]
    segments_pdf = segments_df.toPandas().set_index("tienda").sort_index()
    if not mentions:
        assert segments_pdf.empty
        return 0
    counts = pd.crosstab(*map(list, zip(*mentions)))
    counts = counts[counts.sum(axis=1) >= 10]
    assert segments_pdf["mentions"].to_dict() == counts.sum(axis=1).to_dict()
    assert set(segments_pdf["segment"]) <= set(range(6))
    shares = counts.div(segments_pdf["mentions"], axis=0)
    residuals = shares - shares.groupby(segments_pdf["segment"]).transform("mean")
    assert segments_pdf["distance"].to_dict() == pytest.approx(
        (residuals**2).sum(axis=1).to_dict()
    )
    return segments_pdf["distance"].sum() / max(
        ((shares - shares.mean()) ** 2).to_numpy().sum(), 1e-9
    )


def test_segments_explain_most_of_the_variance(spark, folder, is_realistic):
    segments_df = predictions.store_segments(spark, folder)
    unexplained_ratio = assert_segments(segments_df, read_table(folder, "crm_leads"))
    assert unexplained_ratio <= 0.4 or not is_realistic


def test_identical_crop_distributions_share_a_segment_with_rare_crops(spark):
    many_crops = ",".join(f"cultivo {n}" for n in range(300))
    store_crops = {
        "A": ["Arroz"] * 10,
        "B": ["Arroz"] * 30,
        "C": [many_crops],
        "D": [many_crops] * 2,
    }
    leads = [
        {"tienda": store, "cultivos": crops}
        for store in store_crops
        for crops in store_crops[store]
    ]
    segments_df = segment_stores(make_df(spark, "crm_leads", leads))
    assert assert_segments(segments_df, leads) == pytest.approx(0)


def test_themes_cover_all_free_text_visits(spark, folder, is_realistic):
    barriers = [
        visit["limitantes_compra"] or "" for visit in read_table(folder, "field_visits")
    ]
    notes = [barrier for barrier in barriers if barrier.startswith("Otro:")]
    themes = {
        row["theme"]: row for row in records(predictions.barrier_themes(spark, folder))
    }
    assert sum(row["visits"] for row in themes.values()) >= len(notes)
    if is_realistic:
        assert 5 <= len(themes) <= 20 and NO_THEME not in themes
        for theme, row in themes.items():
            assert row["visits"] == sum(theme in note for note in notes)


def test_themes_capture_topics_and_ignore_context_phrases(spark):
    # The notes are synthetic.
    notes = [
        "Otro: duda sobre el seguro tras las lluvias",
        "Otro: Los seguros; el seguro y la garantía, con su socio",
        "Otro: " + "bla " * 5_000 + "\nespera la garantia tras las lluvias",
        "Otro: pide la garantía con su socio",
        "Otro: muy caro",
        "Otro: CARO",
        "Otro: teme por el granizo",
        "Otro:",
        "Falta el seguro",
        None,
    ]
    visits_df = make_df(
        spark, "field_visits", [{"limitantes_compra": note} for note in notes]
    )
    theme_counts = dict(
        to_tuples(extract_barrier_themes(visits_df).select("theme", "visits"))
    )
    assert theme_counts == {"seguro": 2, "garantía": 3, "caro": 2, NO_THEME: 2}


def test_themes_capture_full_phrases_from_every_clause(spark):
    # The notes are synthetic.
    notes = [
        "Otro: duda por la cuota inicial, muy caro",
        "Otro: teme por la cuota mensual",
    ] * 2
    notes += ["Otro: las cuotas mensuales y caro, sector Norte"] + [
        "Otro: sector Norte"
    ]
    visits_df = make_df(
        spark, "field_visits", [{"limitantes_compra": note} for note in notes]
    )
    theme_counts = dict(
        to_tuples(extract_barrier_themes(visits_df).select("theme", "visits"))
    )
    assert theme_counts == {
        "cuota inicial": 2,
        "cuota mensual": 3,
        "caro": 3,
        NO_THEME: 1,
    }


def test_three_year_old_sales_still_affect_forecast(spark):
    sales = [("A", 2026, 10), ("B", 2026, 10), ("A", 2023, 10_000), ("B", 2023, 0)]
    rows = [
        dict(tienda=s, anio=str(y), mes="Julio", ventas=str(n)) for s, y, n in sales
    ]
    forecast_df = forecast_sales(
        clean_results(make_df(spark, "store_results", rows)), 2026, 7, 1
    )
    # July 2023 has weight 0.8 ** 36, so the store shares are 13.2 / 11.6 and 10 / 11.6 of the level.
    assert dict(to_tuples(forecast_df.select("tienda", "forecast"))) == pytest.approx(
        {"A": 1.1396 * 2505, "B": 0.8604 * 2505}, abs=1
    )


def make_high_cardinality_leads(spark, num_types, min_leads_per_type):
    """Build training leads of many customer types, plus a holdout lead for each of the two rarest."""
    type_expr = f"id div {min_leads_per_type + 1}"
    train_df = spark.range(num_types * (min_leads_per_type + 1)).where(
        f"{type_expr} > 1 OR id % {min_leads_per_type + 1} > 0"
    )
    datasets = [
        (train_df.selectExpr(f"{type_expr} AS id"), EARLY),
        (spark.range(2), LATE),
    ]
    return LEADS.conform(
        union_all(
            df.selectExpr(
                "id AS lead_id",
                "'Sur' AS tienda",
                "'AUTORIZADO' AS aprobacion",
                "IF(id % 2 = 1, 'Ventas', 'CRM') AS estado",
                "'tipo ' || id AS perfil_cliente",
                "'modelo ' || id % 7 AS interes_dron",
                "IF(id % 2 = 1, '100', '1') AS hectareas",
                f"TIMESTAMP_NTZ '{created_at}' AS creado",
            )
            for df, created_at in datasets
        )
    )


@pytest.mark.parametrize("model", [win_scores, impute_hectares])
def test_rare_values_of_high_cardinality_feature_affect_predictions(spark, model):
    predictions_df = model(
        make_high_cardinality_leads(spark, 1_500, 5), TRAINING_CUTOFF
    )
    low, high = (row[2] for row in sorted(to_tuples(predictions_df)))
    assert high > 5 * low


def test_smallest_peer_groups_affect_suggestions(spark, hot_keys):
    suggestions_df = suggest_models(
        make_high_cardinality_leads(spark, 10_500, 30), TRAINING_CUTOFF, count=1
    )
    assert sorted(to_tuples(suggestions_df)) == [
        (n, f"modelo {n}", [f"modelo {n}"]) for n in range(2)
    ]


def test_stores_that_differ_only_in_rare_crops_are_separated(spark):
    common_crops = [",".join(f"cultivo {n}" for n in range(150))] * 30
    store_crops = {
        "A": common_crops,
        "B": ["Quinua"] * 10,
        "C": ["Quinua"] * 11,
        "D": ["Kiwicha"] * 10,
    }
    leads = [
        {"tienda": store, "cultivos": crops}
        for store in store_crops
        for crops in store_crops[store]
    ]
    segments_df = segment_stores(make_df(spark, "crm_leads", leads), segments=3)
    assert assert_segments(segments_df, leads) == pytest.approx(0)
