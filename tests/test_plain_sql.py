"""Verify that each query with a plain SQL definition returns the same rows as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from storepulse.operators import market, rules
from storepulse.plans.catalog import QUERIES
from storepulse.plans.plain_sql import load_sql, list_sql_names
from tests.support.compare import assert_same_rows, records, run_sql

QUERIES_WITH_SQL = [name for name in list_sql_names() if name in QUERIES]

# These queries use a different code path when a key has too many rows for one task.
SKEW_HANDLING_QUERIES = [
    "alert_evidence",
    "alert_feed",
    "barrier_pairs",
    "crop_bundles",
    "intent_by_payback",
    "kpi_history",
    "lead_stage_history",
    "market_by_store",
    "market_profile",
    "rejected_rows",
    "rep_kpi_bands",
    "store_name_matches",
    "store_name_variants",
    "store_scorecard",
]


@pytest.fixture(scope="module", params=["small_folder", "odd_folder", "empty_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


def unworded(spark, name, folder):
    return records(QUERIES[name](spark, folder).drop("titulo", "detalle"))


@pytest.fixture(scope="module")
def running(request, spark, folder):
    """Run the selected queries concurrently, since a single query leaves most cores idle."""
    selected = [
        item for item in request.session.items if "running" in item.fixturenames
    ]
    names = dict.fromkeys(item.callspec.params["name"] for item in selected)
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(unworded, spark, name, folder) for name in names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(running, folder, odd_folder, name):
    expected = run_sql(load_sql(name), folder)
    assert (
        expected or folder != odd_folder
    ), "the odd rows should give this query something to do"
    assert_same_rows(running[name].result(), expected)


@pytest.mark.parametrize("name", SKEW_HANDLING_QUERIES)
def test_query_matches_reference_sql_with_hot_keys(spark, odd_folder, hot_keys, name):
    assert_same_rows(
        unworded(spark, name, odd_folder), run_sql(load_sql(name), odd_folder)
    )


@pytest.mark.parametrize("variable", market.VARIABLES)
def test_single_market_variable(spark, odd_folder, variable):
    profile = run_sql(load_sql("market_profile"), odd_folder)
    expected = [row for row in profile if row["variable"] == variable]
    assert_same_rows(QUERIES[f"market_{variable}"](spark, odd_folder), expected)


@pytest.mark.parametrize(
    "name", [n for n, v in vars(rules).items() if isinstance(v, rules.Rule)]
)
def test_single_rule(spark, medium_folder, name):
    alerts = run_sql(load_sql("alerts"), medium_folder)
    expected = [row for row in alerts if row["tipo"] == getattr(rules, name).tipo]
    assert expected
    assert_same_rows(unworded(spark, f"alert_{name.lower()}", medium_folder), expected)
