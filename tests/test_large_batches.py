"""Tests that upserts with too many keys to broadcast still avoid shuffling most unchanged rows."""

from datetime import datetime

import pytest

from storepulse.jobs import upserts
from storepulse.storage import keyed_table
from tests.support.compare import assert_same_rows, to_tuples
from tests.support.made_up import make_df

LEADS, EDITED = range(2_000), range(0, 2_000, 20)


@pytest.fixture
def regrouped_rows(spark, monkeypatch):
    """Return a function that loads leads, upserts edits and counts the rows the upsert shuffles."""

    def load_and_upsert(table):
        state = {"tienda": "Sur", "aprobacion": "AUTORIZADO", "estado": "CRM"}
        table.load(
            make_df(spark, "crm_leads", [{"lead_id": n, **state} for n in LEADS])
        )
        state |= {
            "estado": "Ventas",
            "editado": datetime(2026, 11, 9),
            "borrado": False,
        }
        edits = [{"edit_id": n, "lead_id": n, **state} for n in EDITED]
        original_latest_versions = upserts.latest_versions
        row_counts = []

        def spy_latest_versions(versions_df):
            row_counts.append(versions_df.count())
            return original_latest_versions(versions_df)

        monkeypatch.setattr(upserts, "latest_versions", spy_latest_versions)
        monkeypatch.setattr(keyed_table, "MAX_BROADCAST_KEYS", len(EDITED) // 5)
        table.apply(make_df(spark, "lead_edits", edits))
        return sum(row_counts)

    return load_and_upsert


def test_funnel_upsert_shuffles_few_unchanged_leads(tables, regrouped_rows):
    funnel = upserts.LiveFunnel(tables)
    assert 2 * len(EDITED) <= regrouped_rows(funnel) < 3 * len(EDITED)
    assert_same_rows(to_tuples(funnel.counts()), [("Sur", 2_000, 1_900, 0, 100)])


def test_lead_table_upsert_shuffles_few_unchanged_leads(tables, regrouped_rows):
    table = upserts.LeadTable(tables)
    assert 2 * len(EDITED) <= regrouped_rows(table) < 3 * len(EDITED)
    expected = [(n, "Ventas", n) if n in EDITED else (n, "CRM", None) for n in LEADS]
    assert_same_rows(
        to_tuples(table.read().select("lead_id", "estado", "last_edit_id")), expected
    )
