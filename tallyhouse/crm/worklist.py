"""Rank suggested actions and open tasks in a single worklist for the sales team."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.customers.actions import assign_actions, build_retail_crm_flags
from tallyhouse.customers.metrics import with_purchase_cadence
from tallyhouse.functions.arithmetic import divide_rounded
from tallyhouse.functions.dates import local_date
from tallyhouse.functions.expressions import cols, first_label, literal
from tallyhouse.model.lake import Lake
from tallyhouse.operators.joins import union_by_name
from tallyhouse.operators.ranking import with_rank
from tallyhouse.periods import DEFAULT_TODAY, end_of_day
from tallyhouse.sources.scratch import stage

from .episodes import (
    update_episodes,
    get_backfill_period,
    build_daily_queues,
    build_history_intervals,
)

IS_OPEN_TASK = "kind = 'task' AND status IN ('open', 'doing')"
OVERDUE, URGENT, ON_TRACK, NEGLECTED, CONTACTED = range(5)
MIN_URGENT_SCORE = 9
MIN_NEGLECTED_DAYS = 7


def build_worklist_items(
    actions: DataFrame, tasks_and_snoozes: DataFrame, today: date
) -> DataFrame:
    """Union the open tasks with the actions for customers who are not claimed, dismissed or snoozed."""
    is_claimed = f"{IS_OPEN_TASK} AND origin = 'claim'"
    is_dismissed_or_snoozed = f"kind = 'snooze' AND (status = 'dismissed' OR due_at > {literal(end_of_day(today))})"
    excluded_ids = (
        tasks_and_snoozes.filter(f"({is_claimed}) OR ({is_dismissed_or_snoozed})")
        .select("customer_id")
        .distinct()
    )
    action_items = actions.join(excluded_ids, "customer_id", "left_anti").select(
        *cols(
            "'action' AS item_kind",
            "customer_id AS ref_id",
            "recently_reached",
            "pending_since",
            urgency="10 - priority",
            value=f"coalesce({divide_rounded('orders_at_stake * lifetime_value', 'order_count')}, 0)",
        )
    )
    task_items = tasks_and_snoozes.filter(IS_OPEN_TASK).select(
        *cols("'task' AS item_kind", "item_id AS ref_id"),
        *cols(
            urgency="7 + coalesce(priority, 0)",
            value="0L",
            due_date=local_date("due_at"),
        ),
    )
    return union_by_name(action_items, task_items)


def rank_worklist(items: DataFrame, today: date) -> DataFrame:
    """Assign bands and rank within each: overdue by due date, neglected by value, the rest by urgency and value."""
    band_conditions = {
        CONTACTED: "recently_reached",
        OVERDUE: f"due_date < {literal(today)}",
        URGENT: f"due_date = {literal(today)} OR urgency >= {MIN_URGENT_SCORE}",
        NEGLECTED: f"datediff({literal(today)}, pending_since) >= {MIN_NEGLECTED_DAYS}",
    }
    order_by = [
        f"IF(band = {OVERDUE}, due_date, NULL)",
        f"IF(band IN ({OVERDUE}, {NEGLECTED}), NULL, urgency) DESC",
        f"IF(band = {OVERDUE}, NULL, value) DESC",
        "item_kind",
        "ref_id",
    ]
    ranked = with_rank(
        items.select(*cols("*", band=first_label(band_conditions, ON_TRACK))),
        order_by,
        ["band"],
    )
    return ranked.selectExpr(
        "item_kind", "ref_id", "urgency", "band", "rank AS band_rank"
    )


def worklist_ranking(
    spark: SparkSession, data_dir: str, *, today: date = DEFAULT_TODAY
) -> DataFrame:
    """Combine suggested actions and open tasks into one worklist, banded and ordered by urgency."""
    lake = Lake(spark, data_dir)
    period = get_backfill_period(today)
    intervals = stage(
        build_history_intervals(
            lake.orders, build_retail_crm_flags(lake, today), period
        )
    )
    episodes = update_episodes(
        None, build_daily_queues(intervals, period), period
    ).select("customer_id", "pending_since")
    actions = assign_actions(
        with_purchase_cadence(intervals.filter("until IS NULL"), literal(today))
    )
    items = build_worklist_items(
        actions.join(episodes, "customer_id", "left"), lake.crm("task", "snooze"), today
    )
    return rank_worklist(items, today)
