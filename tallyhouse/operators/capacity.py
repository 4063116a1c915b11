"""Capacity-constrained assignment, equivalent to sequential greedy allocation but without a row-by-row loop."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tallyhouse.functions.expressions import (
    FRAME_BEFORE_CURRENT_ROW,
    cols,
    map_lookup,
    over,
)
from tallyhouse.sources.scratch import stage

from .joins import lookup_join, union_by_name
from .nested import with_columns_evaluated_once
from .ranking import with_rank

BLOCK_ROWS = 100_000


def _assign_first_open_option(
    queue: DataFrame, preferences: str, cutoff_ranks: Mapping[str, int]
) -> DataFrame:
    """Add `option`: the row's first preference that is still available at its rank in the queue."""
    is_open = f"wish IS NOT NULL AND _turn <= coalesce({map_lookup('wish', cutoff_ranks, 'BIGINT')}, _turn)"
    return with_columns_evaluated_once(
        queue, option=f"get(filter({preferences}, wish -> {is_open}), 0)"
    )


def _count_assignments_per_block(assigned: DataFrame) -> DataFrame:
    """Count each option's assignments in each queue block (`_takers`) and in all earlier blocks (`_before`)."""
    counts = assigned.groupBy("option", "_block").agg(*cols(_takers="count(*)"))
    return counts.select(
        *cols(
            "*",
            _before=f"coalesce(sum(_takers) {over(['option'], ['_block'], FRAME_BEFORE_CURRENT_ROW)}, 0)",
        )
    )


def _rank_within_option(assigned: DataFrame, block_counts: DataFrame) -> DataFrame:
    """Return the assigned rows in the given blocks, with `place`, their rank among all rows with the same option."""
    option_rank = f"_before + row_number() {over(['option', '_block'], ['_turn'])}"
    return lookup_join(assigned, block_counts, ["option", "_block"], "inner").select(
        *cols("*", place=option_rank)
    )


def assign_under_capacity(
    df: DataFrame,
    preferences: str,
    order: Sequence[str],
    capacities: Mapping[str, int],
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Assign each row, in `order`, the first option in its `preferences` array that has capacity left.

    `order` must have no ties. Adds `option` and `place`, the row's 1-based rank within that option; both are null if no
    preferred option is available. An option that has no entry in `capacities` is unlimited.

    The result is fully determined by the cutoff rank at which each option fills up, and the cutoffs are found by
    deferred acceptance (Gale and Shapley, 1962). Each iteration assigns rows as if the current cutoffs were final,
    which can only lower them and corrects at least the earliest wrong one. This takes at most one iteration per option
    that fills up, plus one. The queue is sorted once; each iteration counts assignments per block and ranks rows only
    in the blocks where an option reaches capacity.
    """
    ranked = with_rank(df, order).select(
        *cols(*df.columns, _turn="rank", _block=f"rank DIV {block_rows}")
    )
    queue = stage(ranked)
    capacity = map_lookup("option", capacities, "BIGINT")
    cutoff_ranks = {option: 0 for option, size in capacities.items() if size <= 0}
    while True:
        choices = _assign_first_open_option(queue, preferences, cutoff_ranks)
        assigned = choices.filter("option IS NOT NULL")
        block_counts = stage(_count_assignments_per_block(assigned))
        cutoff_candidates = _rank_within_option(
            assigned,
            block_counts.filter(
                f"{capacity} BETWEEN _before + 1 AND _before + _takers"
            ),
        )
        new_cutoff_ranks = dict(
            cutoff_candidates.filter(f"place = {capacity}")
            .select("option", "_turn")
            .collect()
        )
        if new_cutoff_ranks.items() <= cutoff_ranks.items():
            result = union_by_name(
                _rank_within_option(assigned, block_counts),
                choices.filter("option IS NULL"),
            )
            return result.select(*df.columns, "option", "place")
        cutoff_ranks |= new_cutoff_ranks
