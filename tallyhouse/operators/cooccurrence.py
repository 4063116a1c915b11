"""Exact co-occurrence counts for item pairs that appear in at least two sets, for sets of any size.

Enumerating every pair in every set would make one huge set, such as a stock transfer entered as an order, cost
quadratic time in a single task. Pairs are therefore enumerated directly only for sets that fit in one block. For
larger sets, each item is excluded from the largest set that contains it (its `home` set). This removes a single
outlier set entirely and loses at most one occurrence of any pair, since only the largest set shared by two items can
be the home set of either. A pair that occurs twice is thus still found, and two lookups restore its exact count. The
rest of the large sets goes through a blocked self-join, which distributes the work across the cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.functions.expressions import cols
from tallyhouse.sources.scratch import stage

from .joins import lookup_join, union_by_name

BLOCK_SIZE = 64


def _explode_pairs(sets: DataFrame) -> DataFrame:
    first_items = sets.selectExpr("items", "posexplode(items) AS (place, item_a)")
    return first_items.selectExpr(
        "item_a", "explode(slice(items, place + 2, size(items))) AS item_b"
    )


def _join_pairs_by_block(members: DataFrame) -> DataFrame:
    item_block = "int(pmod(xxhash64(item), blocks))"
    all_blocks = "explode(sequence(0, blocks - 1))"
    left = members.select(
        *cols("set_id", item_a="item", block_a=item_block, block_b=all_blocks)
    )
    right = members.select(
        *cols("set_id", item_b="item", block_a=all_blocks, block_b=item_block)
    )
    return (
        left.join(right, ["set_id", "block_a", "block_b"])
        .filter("item_a < item_b")
        .select("item_a", "item_b")
    )


def count_repeated_pairs(sets: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Return the pairs `item_a` < `item_b` that occur in at least two sets, with their count in `sets`.

    Each input row must have a `set_id` and a sorted array of distinct `items`.
    """
    large_set_items = sets.filter(f"size(items) > {block_size}").select(
        *cols(
            "set_id",
            width="size(items)",
            blocks=f"int(ceil(size(items) / {block_size}))",
            item="explode(items)",
        )
    )
    home_sets = large_set_items.groupBy("item").agg(
        *cols(home="max_by(set_id, struct(width, set_id))")
    )
    members = stage(lookup_join(large_set_items, home_sets, "item"))
    occurrences = union_by_name(
        _explode_pairs(sets.filter(f"size(items) BETWEEN 2 AND {block_size}")),
        _join_pairs_by_block(members.filter("set_id <> home")),
    )
    pairs = occurrences.groupBy("item_a", "item_b").count()
    for side, other_side in (("a", "b"), ("b", "a")):
        home_lookup = members.filter("set_id = home").selectExpr(
            f"item AS item_{side}", f"home AS home_{side}"
        )
        membership_lookup = members.selectExpr(
            f"set_id AS home_{side}",
            f"item AS item_{other_side}",
            f"true AS met_at_{side}",
        )
        pairs = lookup_join(
            lookup_join(pairs, home_lookup, f"item_{side}"),
            membership_lookup,
            [f"home_{side}", f"item_{other_side}"],
        )
    pair_counts = pairs.select(
        *cols("item_a", "item_b", sets="count + IF(met_at_a OR met_at_b, 1, 0)")
    )
    return pair_counts.filter("sets >= 2")
