"""Daily refresh of all data synced from the warehouse to the CRM."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import date
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.crm.campaigns import refresh_segments
from tallyhouse.crm.episodes import track_episodes
from tallyhouse.crm.exports import push_audience
from tallyhouse.crm.identities import build_parties
from tallyhouse.crm.merges import apply_merges
from tallyhouse.crm.optins import issue_and_redeem_vouchers, link_optins
from tallyhouse.crm.search import rebuild_search
from tallyhouse.crm.survivors import SurvivorResolver
from tallyhouse.crm.tags import sync_tags
from tallyhouse.customers.actions import publish_actions
from tallyhouse.customers.segments import publish_segments
from tallyhouse.customers.supply import publish_supply
from tallyhouse.functions.arithmetic import money_total
from tallyhouse.functions.expressions import cols, non_null_elements, literal
from tallyhouse.model.catalogue import PACK_FIELDS
from tallyhouse.model.lake import Lake
from tallyhouse.model.orders import HEADER_COLUMNS, SOLD_LINE_FIELDS
from tallyhouse.operators.joins import union_by_name
from tallyhouse.periods import DEFAULT_TODAY
from tallyhouse.session import run_concurrently
from tallyhouse.sources.constants import create_small_df
from tallyhouse.sources.files import Folder
from tallyhouse.sources.tables import CommitLog, Warehouse

Step = Callable[[Lake, Warehouse], DataFrame]


def _with_merged_customers(step: Callable[..., DataFrame], **kwargs: Any) -> Step:
    """Wrap a step that is not merge-aware so that it reads each party as a single customer."""
    return lambda lake, warehouse: step(
        SurvivorResolver(warehouse).merged(lake), warehouse, **kwargs
    )


def build_refresh_chains(today: date, force_push: bool) -> list[dict[str, Step]]:
    """Return the chains of steps to run after the merges. Steps in a chain must run in order; chains share no tables."""
    return [
        {"copy_profiles": _with_merged_customers(publish_segments, today=today)},
        {
            "copy_actions": _with_merged_customers(publish_actions, today=today),
            "track_episodes": _with_merged_customers(track_episodes, today=today),
        },
        {"copy_supply_reminders": _with_merged_customers(publish_supply, today=today)},
        {
            "sync_parties": build_parties,
            "resolve_identities": link_optins,
            "issue_and_redeem_vouchers": lambda lake, crm: issue_and_redeem_vouchers(
                crm.read("optin_links"), lake, crm
            ),
        },
        {"refresh_segments": partial(refresh_segments, today=today)},
        {"push_audiences": partial(push_audience, today=today, force=force_push)},
        {"sync_tags": _with_merged_customers(sync_tags)},
        {"rebuild_search": rebuild_search},
    ]


def _materialize_shared_inputs(spark: SparkSession, data_dir: str) -> Lake:
    """Materialize the current orders and customers once so that all steps read consistent inputs."""
    lake = Lake(spark, data_dir, line_items=SOLD_LINE_FIELDS, variants=PACK_FIELDS)
    return lake.with_staged(
        orders=lake.orders.select(*HEADER_COLUMNS, "coupon_code", "line_items"),
        customers=lake.customers.drop("addresses", "contacts", "notes", "tags"),
    )


def crm_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    today: date = DEFAULT_TODAY,
    force_push: bool = False,
) -> DataFrame:
    """Run every step of the warehouse-to-CRM refresh and return the row count of each step.

    Each step is checkpointed on completion. If a run is interrupted, the next run for the same day skips the completed
    steps, marks them as `resumed`, and runs the rest. After a successful run, the next one starts from scratch. The
    first run pushes every customer to the campaign service; later runs push only changes unless `force_push` is set.
    """
    lake = _materialize_shared_inputs(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    checkpoint_dir = warehouse.progress_folder("crm_refresh")
    completed_runs = CommitLog(Folder(spark, checkpoint_dir))
    run_info = {
        "run_no": completed_runs.version + 1,
        "as_of": today.isoformat(),
        "forced": force_push,
    }

    def run_chain(chain: Mapping[str, Step]) -> list[dict]:
        results = []
        for name, step in chain.items():
            step_log = CommitLog(Folder(spark, f"{checkpoint_dir}/{name}"))
            resumed = step_log.read().get("run") == run_info
            if not resumed:
                step_log.add(
                    {"run": run_info, "row_count": step(lake, warehouse).count()}
                )
            results.append(
                {
                    **run_info,
                    "step": name,
                    "row_count": step_log.read()["row_count"],
                    "resumed": resumed,
                }
            )
        return results

    chain_results = [run_chain({"apply_merges": apply_merges})]
    chain_results += run_concurrently(
        spark,
        *(
            partial(run_chain, chain)
            for chain in build_refresh_chains(today, force_push)
        ),
    )
    completed_runs.add(run_info)
    schema = "run_no INT, as_of DATE, step STRING, row_count BIGINT, resumed BOOLEAN"
    return create_small_df(
        spark, (result for results in chain_results for result in results), schema
    )


def crm_survivor_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    today: date = DEFAULT_TODAY,
    force_push: bool = False,
) -> DataFrame:
    """Propagate merges to identities, search, segments and the pushed audience; return a summary per party.

    Run this subset of `crm_refresh` after staff have merged records, to avoid waiting for the nightly run.
    """
    lake = _materialize_shared_inputs(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    apply_merges(lake, warehouse)
    steps = build_parties, rebuild_search, partial(refresh_segments, today=today)
    push_step = partial(push_audience, today=today, force=force_push)
    identities, tokens, segments, _ = run_concurrently(
        spark, *(partial(step, lake, warehouse) for step in (*steps, push_step))
    )
    resolver = SurvivorResolver(warehouse)
    party_records = union_by_name(
        resolver.resolve(lake.customers).selectExpr("customer_id", "true AS is_member"),
        identities.selectExpr("owner_id AS customer_id", "identity_type"),
        tokens.select("customer_id", "token_type"),
        resolver.resolve(lake.orders.filter("is_purchase")).select(
            "customer_id", "order_date", "total"
        ),
    )
    parties = party_records.groupBy("customer_id").agg(
        *cols(
            members="count(is_member)",
            identities="count(identity_type)",
            tokens="count(token_type)",
            order_count="count(order_date)",
            lifetime_value=money_total("total"),
            recency_days=f"datediff({literal(today)}, max(order_date))",
        )
    )
    party_campaigns = segments.groupBy("customer_id").agg(
        *cols(places="sort_array(collect_list(campaign))")
    )
    return (
        parties.filter("members > 0")
        .join(party_campaigns, "customer_id", "left")
        .select(
            *cols(
                "customer_id AS party_id",
                *parties.columns[1:],
                segments=non_null_elements("places"),
            )
        )
    )
