"""Validate prospect groups against a reference graph search and sketches against exact counts."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from storepulse.plans import demand, prospects
from storepulse.reports import sketches
from tests.support import by_hand
from tests.support.compare import assert_same_rows, read_table, records, to_tuples


@pytest.fixture(params=["odd_folder", "medium_folder", "empty_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


def reference_groups(folder):
    edges = []
    for lead in read_table(folder, "crm_leads"):
        email = (lead["correo"] or "").strip(" ").encode().lower()
        identifiers = [lead["lead_id"], by_hand.normalize_phone(lead["telefono"])]
        identifiers.append(email if b"@" in email else None)
        edges += [(lead["lead_id"], node) for node in identifiers if node is not None]
    groups = [
        [n for n in nodes if isinstance(n, int)]
        for nodes in by_hand.connected_components(edges)
    ]
    return [(lead_id, min(group), len(group)) for group in groups for lead_id in group]


def test_prospect_groups(spark, folder):
    assert_same_rows(
        to_tuples(prospects.prospect_groups(spark, folder)), reference_groups(folder)
    )


def test_prospect_groups_with_hot_keys(spark, odd_folder, hot_keys):
    actual = to_tuples(prospects.prospect_groups(spark, odd_folder))
    assert_same_rows(actual, reference_groups(odd_folder))


def test_hectare_quantile_rank_error_is_within_one_percent(spark, folder):
    hectares_by_store = defaultdict(list)
    for lead in read_table(folder, "crm_leads"):
        hectares = by_hand.number(lead["hectareas"])
        if by_hand.text(lead["tienda"]) and hectares is not None:
            hectares_by_store[lead["tienda"]].append(hectares)
            hectares_by_store[None].append(hectares)

    rows = records(demand.approx_hectare_quantiles(spark, folder))
    assert Counter(row["tienda"] for row in rows) == Counter(list(hectares_by_store))
    for row in rows:
        values = sorted(hectares_by_store[row["tienda"]])
        assert row["n"] == len(values)
        for name, q in sketches.QUANTILES.items():
            min_rank = math.floor((q - 0.01) * row["n"])
            max_rank = math.ceil((q + 0.01) * row["n"])
            assert row[name] in values[max(min_rank - 1, 0) : max_rank]


def test_approx_distinct_prospects_are_within_five_percent(spark, folder):
    phones = defaultdict(list)
    for lead in read_table(folder, "crm_leads"):
        phone = by_hand.normalize_phone(lead["telefono"])
        if phone and by_hand.text(lead["tienda"]) and lead["creado"]:
            month = lead["creado"].date().replace(day=1)
            for group in [(lead["tienda"], None), (None, month), (None, None)]:
                phones[group].append(phone)

    rows = to_tuples(prospects.approx_distinct_prospects(spark, folder))
    assert_same_rows(
        [row[:3] for row in rows], [(*g, len(values)) for g, values in phones.items()]
    )
    for store, month, _, estimate in rows:
        assert estimate == pytest.approx(
            len(set(phones[store, month])), rel=0.05, abs=1
        )


def assert_frequent(rows, variable, counts):
    total = sum(counts.values())
    reported = {row["clave"]: row for row in rows if row["variable"] == variable}
    assert {answer for answer, n in counts.items() if n >= 0.01 * total} <= set(
        reported
    )
    for answer, row in reported.items():
        assert row["total"] == total
        assert counts[answer] >= 0.005 * total >= abs(row["estimate"] - counts[answer])


def test_frequent_answers(spark, folder):
    rows = records(demand.approx_frequent_answers(spark, folder))
    sources = {"cultivos": "crm_leads", "roi_meses": "field_visits"}
    for variable, table in (sources | {"limitantes_compra": "field_visits"}).items():
        answers = (by_hand.text(row[variable]) for row in read_table(folder, table))
        assert_frequent(rows, variable, Counter(filter(None, answers)))


def test_frequent_answers_when_cardinality_exceeds_sketch_capacity(spark):
    answer_col = F.expr(
        "IF(id % 100 = 0, 'just in', IF(id % 201 = 1, 'just out', string(id)))"
    )
    df = spark.range(0, 400_000, 1, 4).withColumns(
        dict.fromkeys(["cultivos", "roi_meses", "limitantes_compra"], answer_col)
    )
    counts = Counter(answer for answer, in to_tuples(df.select("cultivos")))
    assert_frequent(records(sketches.find_frequent_answers(df, df)), "cultivos", counts)
