"""Action episodes: the queue is rebuilt daily, but an ongoing action keeps its episode id and start date."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.customers.actions import assign_actions, build_retail_crm_flags
from tallyhouse.customers.metrics import HISTORY_AGGREGATES, with_purchase_cadence
from tallyhouse.functions.expressions import (
    FRAME_TO_CURRENT_ROW,
    cols,
    is_true,
    literal,
    over,
)
from tallyhouse.model.lake import Lake
from tallyhouse.periods import DEFAULT_TODAY, Period
from tallyhouse.sources.tables import Warehouse

BACKFILL_DAYS = 14


def get_backfill_period(today: date) -> Period:
    """Return the date range to backfill on the first run."""
    return Period(today - timedelta(BACKFILL_DAYS - 1), today)


def build_history_intervals(
    orders: DataFrame, crm_flags: DataFrame, period: Period
) -> DataFrame:
    """Compute each buyer's cumulative purchase history as of the period's first day and each later order date.

    An interval is valid from `since` through `until`; the last one is open-ended and covers all the customer's orders.
    """
    daily_orders = orders.groupBy(
        *cols("customer_id", since=f"greatest(order_date, {literal(period.first)})")
    )
    window_spec = ["customer_id"], ["since"]
    agg_funcs = {
        **dict.fromkeys(HISTORY_AGGREGATES, "sum"),
        "first_date": "min",
        "last_date": "max",
    }
    running_aggs = {
        name: f"{func}({name}) {over(*window_spec, FRAME_TO_CURRENT_ROW)}"
        for name, func in agg_funcs.items()
    }
    return (
        daily_orders.agg(*cols(**HISTORY_AGGREGATES))
        .select(
            *cols(
                "customer_id",
                "since",
                until=f"lead(since) {over(*window_spec)} - 1",
                **running_aggs,
            )
        )
        .filter("order_count > 0")
        .join(crm_flags, "customer_id")
    )


def build_daily_queues(intervals: DataFrame, period: Period) -> DataFrame:
    """Build the action queue for each day in the period."""
    last_day = literal(period.last)
    daily_history = intervals.filter(f"since <= {last_day}").selectExpr(
        "*", f"explode(sequence(since, least(until, {last_day}))) AS day"
    )
    return assign_actions(with_purchase_cadence(daily_history, "day")).select(
        "customer_id", "day", "action_type"
    )


def update_episodes(
    stored_episodes: DataFrame | None, queues: DataFrame, period: Period
) -> DataFrame:
    """Apply the period's queues to the episodes from the day before it. Equivalent to processing one day at a time."""
    first_day, last_day = map(literal, period)
    previous_action = (
        f"lag(struct(day + 1 AS day, action_type)) {over(['customer_id'], ['day'])}"
    )
    streaks = queues.select(
        *cols("*", goes_on=is_true(f"{previous_action} = struct(day, action_type)"))
    ).groupBy("customer_id")
    streaks = streaks.agg(
        *cols(
            action_type=f"max(action_type) FILTER (WHERE day = {last_day})",
            began="max(day) FILTER (WHERE NOT goes_on)",
        )
    ).filter("action_type IS NOT NULL")
    pending_since = "began"
    if stored_episodes is not None:
        previous_episodes = stored_episodes.select(
            *cols(
                "customer_id",
                "action_type",
                began=first_day,
                earlier_start="pending_since",
            )
        )
        streaks = streaks.join(
            previous_episodes, ["customer_id", "action_type", "began"], "left"
        )
        pending_since = "coalesce(earlier_start, began)"
    episode_id = "md5(concat_ws('|', customer_id, action_type, pending_since))"
    return streaks.select(
        *cols(
            "customer_id",
            "action_type",
            pending_since=pending_since,
            episode_id=episode_id,
        )
    )


def track_episodes(lake: Lake, warehouse: Warehouse, today: date) -> DataFrame:
    """Update the stored episodes through `today` and return them. Rerunning an already processed day is a no-op."""
    table = warehouse.table("action_episodes")
    period = get_backfill_period(today)
    stored_episodes = None
    if table.exists:
        period = Period(
            date.fromisoformat(table.state["through"]) + timedelta(1), today
        )
        stored_episodes = table.read()
    if period.first <= today:
        queues = build_daily_queues(
            build_history_intervals(
                lake.orders, build_retail_crm_flags(lake, today), period
            ),
            period,
        )
        table.replace(
            update_episodes(stored_episodes, queues, period), through=today.isoformat()
        )
    days_pending = f"datediff({literal(today)}, pending_since) AS days_pending"
    return table.read().selectExpr(
        "customer_id", "action_type", "pending_since", days_pending, "episode_id"
    )


def action_episode_tracking(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    today: date = DEFAULT_TODAY,
) -> DataFrame:
    """Update the stored episodes for every day since the last run, or backfill the last 14 days on the first run."""
    return track_episodes(Lake(spark, data_dir), Warehouse(spark, out_dir), today)
