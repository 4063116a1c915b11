"""Customer merge requests. Order matters: once merged away, a customer cannot be a later merge's source or target."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.expressions import cols, first_label, is_true, is_in
from tallyhouse.model.lake import Lake
from tallyhouse.operators.graph import connected_components
from tallyhouse.operators.joins import semi_join, lookup_join, union_by_name, anti_join
from tallyhouse.sources.scratch import stage
from tallyhouse.sources.tables import Warehouse

from .identities import build_parties

MERGE_ID_COLUMNS = ("customer_id", "into_customer_id")
REQUEST_COLUMNS = ("created_at", "item_id", *MERGE_ID_COLUMNS)
_SORT_KEY = "struct(created_at, item_id)"


def _filter_unblocked(requests: DataFrame, blocking_requests: DataFrame) -> DataFrame:
    """Drop requests whose source or target is merged away by an earlier request in `blocking_requests`."""
    first_merges = blocking_requests.groupBy("customer_id").agg(
        *cols(absorbed_at=f"min({_SORT_KEY})")
    )
    for id_column in MERGE_ID_COLUMNS:
        joined = lookup_join(requests, first_merges, {id_column: "customer_id"})
        requests = joined.filter(f"NOT {is_true(f'absorbed_at < {_SORT_KEY}')}").drop(
            "absorbed_at"
        )
    return requests


def _replay_requests(requests: DataFrame) -> DataFrame:
    """Replay each group of potentially conflicting requests sequentially, and return the requests that apply.

    A customer who is never a merge source cannot block a request, so a high-degree target does not connect groups.
    """
    chained_requests = semi_join(
        requests, requests, {"into_customer_id": "customer_id"}
    )
    components = connected_components(
        chained_requests.selectExpr("customer_id AS a", "into_customer_id AS b")
    )
    grouped = lookup_join(requests, components, {"customer_id": "node"})
    grouped = grouped.select(
        *cols(*REQUEST_COLUMNS, group="coalesce(component, customer_id)")
    )

    def replay_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_group, merged_ids = None, set()
        for batch in batches:
            keep_mask = []
            for group, source, target in zip(
                *batch.select(["group", *MERGE_ID_COLUMNS]).to_pydict().values()
            ):
                if group != current_group:
                    current_group, merged_ids = group, set()
                keep_mask.append(source not in merged_ids and target not in merged_ids)
                if keep_mask[-1]:
                    merged_ids.add(source)
            yield batch.filter(pa.array(keep_mask, pa.bool_()))

    sorted_requests = grouped.repartition("group").sortWithinPartitions(
        "group", "created_at", "item_id"
    )
    return sorted_requests.mapInArrow(replay_partition, grouped.schema).drop("group")


def resolve_merge_requests(valid_requests: DataFrame) -> DataFrame:
    """Return the valid requests that apply when all are processed in order.

    A request that no earlier request could block always applies, which in turn rejects the requests it blocks. Joins
    resolve both cases in bulk. The remaining requests depend on each other and are replayed per group, in parallel.
    """
    requests = valid_requests.select(*REQUEST_COLUMNS)
    unblocked = stage(_filter_unblocked(requests, requests))
    unresolved = stage(
        _filter_unblocked(anti_join(requests, unblocked, "item_id"), unblocked)
    )
    return union_by_name(unblocked, stage(_replay_requests(unresolved)))


def resolve_final_survivors(applied_requests: DataFrame) -> DataFrame:
    """Add `final_customer_id` to each applied request.

    A merged-away customer is never a later target, so the target of a component's last merge is its only survivor.
    """
    components = connected_components(
        applied_requests.selectExpr("customer_id AS a", "into_customer_id AS b")
    )
    grouped = lookup_join(applied_requests, components, {"customer_id": "node"})
    survivors = grouped.groupBy("component").agg(
        *cols(final_customer_id=f"max_by(into_customer_id, {_SORT_KEY})")
    )
    return lookup_join(grouped, survivors, "component").drop("component")


def validate_merge_requests(requests: DataFrame, customers: DataFrame) -> DataFrame:
    """Add a `refusal` reason to requests that reference an unknown customer or merge a customer into itself."""
    for id_column in MERGE_ID_COLUMNS:
        known_customers = customers.selectExpr(
            "customer_id", f"true AS {id_column}_known"
        )
        requests = lookup_join(requests, known_customers, {id_column: "customer_id"})
    rejection_rules = {
        "missing": "customer_id_known IS NULL OR into_customer_id_known IS NULL",
        "same": "customer_id = into_customer_id",
    }
    return requests.select(
        *cols(*REQUEST_COLUMNS, refusal=first_label(rejection_rules))
    )


def apply_merges(
    lake: Lake, warehouse: Warehouse, undo: Sequence[int] = ()
) -> DataFrame:
    """Write the `merge_log` table read by `SurvivorResolver`, and return the outcome of every request."""
    merge_log = warehouse.table("merge_log")
    requests = stage(validate_merge_requests(lake.crm("merge"), lake.customers))
    undone_ids = sorted({*merge_log.state.get("undone", ()), *undo})
    applied = resolve_merge_requests(requests.filter("refusal IS NULL"))
    active_merges = merge_log.replace(
        resolve_final_survivors(applied.filter(f"NOT {is_in('item_id', undone_ids)}")),
        undone=undone_ids,
    )
    decisions = applied.selectExpr(
        "item_id",
        f"IF({is_in('item_id', undone_ids)}, 'undone', 'applied') AS decision",
    )
    return (
        requests.join(decisions, "item_id", "left")
        .join(active_merges.select("item_id", "final_customer_id"), "item_id", "left")
        .selectExpr(
            "item_id",
            *MERGE_ID_COLUMNS,
            "coalesce(refusal, decision, 'already_merged') outcome",
            "final_customer_id",
        )
    )


def party_merge_apply(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    undo: Sequence[int] = (),
) -> DataFrame:
    """Apply the merge requests in order and return each request's outcome and final survivor.

    Phones, emails and codes are reassigned to the survivor immediately; other data is reassigned when its job next
    runs. `undo` lists applied requests to revert permanently, which restores the original owners in the same way.
    """
    lake = Lake(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    outcomes = apply_merges(lake, warehouse, undo)
    build_parties(lake, warehouse)
    return outcomes
