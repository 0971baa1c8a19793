"""Test Jaccard grouping against an all-pairs comparison of synthetic texts and edited copies."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from storepulse.llm import queries
from storepulse.llm.jaccard.join import JaccardJoin
from storepulse.llm.jaccard.plain_sql import GROUPS_OF_FOUR_WORD_SHINGLES_AT_85_PERCENT
from storepulse.llm.jaccard.rarest import select_rarest_shingles
from storepulse.llm.kernels.shingle_sets import Tile, shingle_sets
from tests.llm import by_hand
from tests.llm.made_up import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
)
from tests.support.compare import (
    assert_same_rows,
    read_table,
    records,
    run_sql,
    to_tuples,
)

TEXT = st.text("aAbÉ \n", min_size=1, max_size=120).filter(str.strip)


def mutate_text(text, n_edits, rng):
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words[: len(words) - rng.randrange(n_edits + 1)])


@given(st.lists(TEXT, min_size=2, max_size=6), st.integers(1, 4))
@settings(deadline=None)
def test_bitmaps_give_upper_bound_on_exact_overlap(texts, width):
    sets = [by_hand.shingle_set(text, width) for text in texts]
    tile = Tile(*shingle_sets(pa.array(texts), width))
    all_indices = np.arange(len(texts))
    overlaps = [len(sets[0] & other) for other in sets]
    assert tile.sizes.tolist() == list(map(len, sets))
    assert tile.overlaps(0, all_indices).tolist() == overlaps
    assert (tile.overlap_bounds(0, all_indices) >= overlaps).all()


def test_tile_intersects_each_near_duplicate_once_and_skips_unrelated_texts(
    monkeypatch,
):
    rng = Random(0)
    compared = []
    original_overlaps = Tile.overlaps
    texts = [mutate_text(generate_text(0, 300), 1, rng) for _ in range(100)]
    texts += [generate_text(n, 300) for n in range(1, 101)]
    monkeypatch.setattr(
        Tile,
        "overlaps",
        lambda *args: compared.extend(args[2]) or original_overlaps(*args),
    )
    tile = Tile(*shingle_sets(pa.array(texts), 4))
    assert (
        len(list(tile.spanning_links(np.arange(200), np.zeros(200), 85)))
        == len(compared)
        == 99
    )


def test_shared_boilerplate_produces_no_candidate_pairs(spark):
    docs_df = make_documents_df(
        spark,
        [
            (n, f"{generate_text('shared', 150)} {generate_text(n, 50)}")
            for n in range(200)
        ],
    )
    assert to_tuples(
        select_rarest_shingles(docs_df, 0, 4, 85).select("marks").distinct()
    ) == [([],)]


def test_handles_edge_case_rows_and_similarity_at_threshold(spark):
    words = [f"w{n}" for n in range(23)]
    rows = [
        *EDGE_CASE_ROWS,
        (20, f"{LONG_TEXT} and more"),
        (21, "ONE"),
        (22, "one one"),
        (23, "àé İß 😀 漢字 é  <|endoftext|>"),
        # Sharing 17 of 20 shingles is exactly the 85% threshold.
        (30, " ".join(words)),
        (31, " ".join(words[3:])),
        (32, " ".join(words[:-4])),
    ]
    actual = to_tuples(JaccardJoin(4, 85).groups(make_documents_df(spark, rows)))
    assert_same_rows(actual, by_hand.jaccard_groups(rows, 4, 85))
    assert {(31, 17, 30), (32, 16, 32), (2, 0, 2), (12, 1, 11), (21, 1, 4)} <= set(
        actual
    )


@pytest.mark.parametrize(("width", "percent"), [(4, 85), (2, 90)])
def test_handles_dense_clusters_with_chains_and_outliers(
    spark, hot_keys, width, percent
):
    rng, texts = Random(width), [generate_text("chain", 120)]
    for _ in range(30):
        texts.append(mutate_text(texts[-1], 1, rng))
    texts += [
        mutate_text(generate_text("crowd", 150), rng.randint(0, 5), rng)
        for _ in range(120)
    ]
    texts += [mutate_text(text, 1, rng) for text in texts[-40:]]
    texts += [generate_text("growing", n_words) for n_words in range(20, 400, 9)]
    rows = list(zip(rng.sample(range(1_000), len(texts)), texts))
    groups_df = JaccardJoin(width, percent, tile_shingles=2_000).groups(
        make_documents_df(spark, rows)
    )
    assert_same_rows(to_tuples(groups_df), by_hand.jaccard_groups(rows, width, percent))


def test_links_returns_edges_connecting_each_group(spark):
    rows = [(n, " ".join(f"w{i}" for i in range(n, n + 23))) for n in (1, 2, 3, 9)]
    links = to_tuples(
        JaccardJoin(4, 85).links(make_documents_df(spark, [*rows, (10, rows[0][1])]))
    )
    assert sorted(sorted(link[:2]) for link in links) == [[1, 2], [2, 3]]
    assert {link[2:] for link in links} == {(19, 21)}


def test_handles_empty_input_and_blank_documents(spark, no_documents):
    assert to_tuples(JaccardJoin().groups(no_documents)) == []
    groups_df = JaccardJoin().groups(
        make_documents_df(spark, [(1, None), (2, " "), (3, " ")])
    )
    assert_same_rows(to_tuples(groups_df), [(1, 0, 1), (2, 0, 2), (3, 0, 3)])


def test_jaccard_groups_query_on_sample_documents(spark, medium_folder):
    docs = [
        (row["doc_id"], row["text"]) for row in read_table(medium_folder, "documents")
    ]
    actual = records(queries.jaccard_groups(spark, medium_folder))
    assert_same_rows(
        [tuple(row.values()) for row in actual], by_hand.jaccard_groups(docs, 4, 85)
    )
    sql_rows = run_sql(
        GROUPS_OF_FOUR_WORD_SHINGLES_AT_85_PERCENT, medium_folder, ["documents"]
    )
    assert_same_rows(actual, sql_rows)
