"""Compute win probabilities for open stages, modelling each store's transitions as a Markov chain.

A store normally uses a handful of stages, and its chain is solved directly in one task. Stage names
are free text, though, so one store may have thousands. Such a chain is first reduced by state
elimination using joins: a stage's incoming transitions are rerouted to its successors, which leaves
all other probabilities unchanged. Eliminated stages are then solved by back substitution. Most
transitions in such a store involve one of its few real stages, so the joins salt those hot keys.
"""

from __future__ import annotations

from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.operators.funnel import WON
from storepulse.operators.skew import (
    HotKeys,
    join_lookup,
    repartition_across_cores,
    get_target_partitions,
)
from storepulse.storage.scratch import materialize

# Maximum number of stages that one task solves as a dense system (a 72 MB matrix).
MAX_DENSE_STAGES = 3_000

# The bucket count scales with the data, so that each bucket's matrices take a few megabytes.
_CELLS_PER_BUCKET = 1_000_000
_BUCKETS_PER_TASK = 2

_STAGE_KEY = ["tienda", "estado"]
_TARGET_KEY = ["tienda", "next_stage"]
# Sentinel for terminal stages other than a sale. Empty cells are missing, so no real stage collides.
_DEAD_END = ""


def compute_win_probabilities(
    transitions: DataFrame, max_dense_stages: int = MAX_DENSE_STAGES
) -> DataFrame:
    """Return each stage's exit count and win probability from `lead_edits.count_stage_transitions`."""
    transitions = materialize(transitions)
    stages = transitions.groupBy(*_STAGE_KEY).agg(F.expr("sum(moves) AS moves"))
    chain = transitions.selectExpr(*_STAGE_KEY, "next_stage", "double(moves) AS weight")

    eliminations = []
    for iteration in count():
        sizes = chain.groupBy("tienda").agg(F.expr("count(DISTINCT estado) AS size"))
        max_size, matrix_cells = sizes.selectExpr(
            "max(size)", "sum(size * (size + 2))"
        ).first()
        if (max_size or 0) <= max_dense_stages:
            break
        chain = materialize(_merge_dead_ends(chain))
        oversized_stores = sizes.filter(f"size > {max_dense_stages}").select("tienda")
        hot_keys = HotKeys.find(_explode_endpoints(chain), _STAGE_KEY)
        oversized_chains = join_lookup(chain, oversized_stores, ["tienda"])
        exits = materialize(
            _find_removable_stage_exits(oversized_chains, hot_keys, iteration)
        )
        eliminations.append((exits, hot_keys))
        chain = materialize(_eliminate_stages(chain, exits, hot_keys))

    probabilities = _solve_stores(chain, matrix_cells or 0)
    for exits, hot_keys in reversed(eliminations):
        probabilities = materialize(probabilities)
        probabilities = probabilities.unionByName(
            _back_substitute_probabilities(exits, probabilities, hot_keys)
        )
    return stages.join(probabilities, _STAGE_KEY, "left").selectExpr(
        *_STAGE_KEY,
        "moves",
        "least(greatest(coalesce(chance, 0D), 0D), 1D) AS win_probability",
    )


def _sum_transition_weights(chain: DataFrame) -> DataFrame:
    return chain.groupBy(*_STAGE_KEY, "next_stage").agg(F.expr("sum(weight) AS weight"))


def _explode_endpoints(chain: DataFrame) -> DataFrame:
    return chain.selectExpr(
        "tienda", "posexplode(array(estado, next_stage)) AS (side, estado)"
    )


def _solve_stores(chain: DataFrame, matrix_cells: int) -> DataFrame:
    """Compute stage win probabilities by hashing stores into buckets and batch-solving each one."""

    def solve_batch(transitions: np.ndarray) -> np.ndarray:
        """`transitions[store, stage]` holds the weights to each stage, a win and other outcomes."""
        transitions = transitions / transitions.sum(axis=2, keepdims=True)
        to_open = transitions[:, :, :-2]
        to_won = transitions[:, :, -2:-1]
        # Stages that can't reach a sale stay at exactly 0. Masking them makes the system nonsingular.
        can_win = to_won > 0
        while (frontier := (to_open @ can_win > 0) & ~can_win).any():
            can_win |= frontier
        return (
            np.linalg.solve(np.eye(to_open.shape[1]) - to_open * can_win, to_won)
            * can_win
        )

    def solve_bucket(bucket: pa.Table) -> pa.Table:
        store_ids = (
            bucket["tienda"]
            .combine_chunks()
            .dictionary_encode()
            .indices.to_numpy()
            .astype(int)
        )
        stage_names = pa.concat_arrays(
            [bucket[endpoint].combine_chunks() for endpoint in ("estado", "next_stage")]
        )
        stage_codes = stage_names.dictionary_encode().indices.to_numpy().reshape(2, -1)
        source, target = store_ids * len(stage_names) + stage_codes

        # Stages are numbered by store, so each store has a contiguous index range from `start`.
        stages, first_edge, row = np.unique(
            source, return_index=True, return_inverse=True
        )
        sizes = np.bincount(store_ids[first_edge])
        start = (sizes.cumsum() - sizes)[store_ids]
        is_won = pc.equal(bucket["next_stage"], WON).to_numpy()
        target_index = np.searchsorted(stages, target) - start
        column = np.select([np.isin(target, stages), is_won], [target_index, -2], -1)

        probabilities = np.zeros(len(stages))
        for size in np.unique(sizes):
            edge_mask = sizes[store_ids] == size
            batch_position = np.cumsum(sizes == size)
            transitions = np.zeros((batch_position[-1], size, size + 2))
            indices = (
                batch_position[store_ids[edge_mask]] - 1,
                (row - start)[edge_mask],
                column[edge_mask],
            )
            np.add.at(transitions, indices, bucket["weight"].to_numpy()[edge_mask])
            probabilities[edge_mask[first_edge]] = solve_batch(transitions).ravel()
        return (
            bucket.select(_STAGE_KEY)
            .take(first_edge)
            .append_column("chance", pa.array(probabilities))
        )

    num_buckets = (
        _BUCKETS_PER_TASK * get_target_partitions(chain.sparkSession)
        + matrix_cells // _CELLS_PER_BUCKET
    )
    bucketed = repartition_across_cores(
        chain.selectExpr("*", f"pmod(xxhash64(tienda), {num_buckets}) AS lot"), "lot"
    )
    schema = "tienda string, estado string, chance double"
    return bucketed.groupBy("lot").applyInArrow(solve_bucket, schema)


def _merge_dead_ends(chain: DataFrame) -> DataFrame:
    """Merge all terminal stages other than `WON` into `_DEAD_END`."""
    non_terminal = chain.selectExpr(
        "tienda", "estado AS next_stage", "true AS goes_on"
    ).distinct()
    target = (
        f"IF(goes_on OR next_stage = '{WON}', next_stage, '{_DEAD_END}') AS next_stage"
    )
    flagged = HotKeys.find(chain, _TARGET_KEY).join(
        chain, non_terminal, _TARGET_KEY, "left"
    )
    return _sum_transition_weights(flagged.selectExpr(*_STAGE_KEY, target, "weight"))


def _find_removable_stage_exits(
    chain: DataFrame, hot_keys: HotKeys, seed: int
) -> DataFrame:
    """Return the outgoing transitions of a set of non-adjacent stages, normalised to sum to 1.

    A stage is selected if its degree is lower than all its neighbours', which limits fill-in.
    """
    ranks = (
        _explode_endpoints(chain)
        .groupBy(*_STAGE_KEY)
        .agg(F.expr("count(*) AS links"), F.expr("min(side) = 0 AS has_exits"))
        .filter("has_exits")
        .selectExpr(
            *_STAGE_KEY,
            f"struct(links, xxhash64(estado, {seed}) AS lot, estado) AS rank",
        )
    )
    excluded_stages = (
        hot_keys.join(
            hot_keys.join(chain, ranks, _STAGE_KEY),
            ranks.toDF(*_TARGET_KEY, "next_rank"),
            _TARGET_KEY,
        )
        .selectExpr("tienda", "greatest(rank, next_rank).estado AS estado")
        .distinct()
    )
    exits = hot_keys.join(chain, excluded_stages, _STAGE_KEY, "left_anti")
    totals = exits.groupBy(*_STAGE_KEY).agg(F.expr("sum(weight) AS total"))
    with_totals = hot_keys.join(exits, totals, _STAGE_KEY)
    return with_totals.selectExpr(*_STAGE_KEY, "next_stage", "weight / total AS weight")


def _eliminate_stages(
    chain: DataFrame, exits: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Remove the stages in `exits`, rerouting their incoming transitions to their successors.

    Resulting self-loops only delay the outcome, so they are dropped. A stage left with no other
    transition is part of a closed cycle and becomes terminal.
    """
    remaining = hot_keys.join(
        chain, exits.select(*_STAGE_KEY).distinct(), _STAGE_KEY, "left_anti"
    )
    rerouted = hot_keys.join(
        remaining, exits.toDF(*_TARGET_KEY, "beyond", "share"), _TARGET_KEY, "left"
    ).selectExpr(
        *_STAGE_KEY,
        "coalesce(beyond, next_stage) AS next_stage",
        "weight * coalesce(share, 1D) AS weight",
    )
    return _sum_transition_weights(
        rerouted.filter("estado != next_stage AND weight > 0")
    )


def _back_substitute_probabilities(
    exits: DataFrame, probabilities: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    with_probabilities = hot_keys.join(
        exits, probabilities.toDF(*_TARGET_KEY, "chance"), _TARGET_KEY, "left"
    )
    target_probability = f"IF(next_stage = '{WON}', 1D, coalesce(chance, 0D))"
    return with_probabilities.groupBy(*_STAGE_KEY).agg(
        F.expr(f"sum(weight * {target_probability}) AS chance")
    )
