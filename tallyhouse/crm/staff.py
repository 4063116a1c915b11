"""Weekly activity and performance metrics for each member of the sales team."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.customers.actions import SPOKEN_OUTCOMES
from tallyhouse.functions.arithmetic import money_total, ratio
from tallyhouse.functions.dates import local_date, week_start_of
from tallyhouse.functions.expressions import cols, non_null_elements, is_in
from tallyhouse.functions.text import normal_email, trim_to_null
from tallyhouse.model.lake import Lake
from tallyhouse.operators.joins import union_by_name
from tallyhouse.operators.picking import first_per_key

# For effort metrics, any customer response counts as reached, even a refusal.
IS_REACHED = is_in("outcome", (*SPOKEN_OUTCOMES, "callback", "refused", "purchased"))
MIN_CONVERSATION_SECONDS = 60
STAFF_WEEK_KEY = ("staff_email", "week_start")


def _with_staff_week(
    rows: DataFrame, email: str, timestamp: str, **columns: str
) -> DataFrame:
    keyed = rows.select(
        *cols(
            staff_email=normal_email(email),
            week_start=week_start_of(local_date(timestamp)),
            **columns,
        )
    )
    return keyed.dropna(subset=list(STAFF_WEEK_KEY))


def outreach_effort_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute completion and reach metrics for claimed tasks by staff member, week and action type."""
    lake = Lake(spark, data_dir)
    latest_outcomes = lake.crm("activity").groupBy(*cols(item_id="task_id"))
    latest_outcomes = latest_outcomes.agg(
        *cols(outcome="max_by(outcome, struct(created_at, item_id))")
    )
    claimed_tasks = (
        lake.crm("task")
        .filter("origin = 'claim'")
        .drop("outcome")
        .join(latest_outcomes, "item_id", "left")
    )
    action_types = f"array_distinct({non_null_elements('action_types')})"
    tasks = _with_staff_week(
        claimed_tasks,
        "staff_email",
        "created_at",
        action_type=f"explode(IF(size({action_types}) > 0, {action_types}, array('none')))",
        status="status",
        days_taken=f"datediff({local_date('completed_at')}, {local_date('created_at')})",
        is_reached=IS_REACHED,
    )
    return tasks.groupBy(*STAFF_WEEK_KEY, "action_type").agg(
        *cols(
            tasks="count(*)",
            pending="count_if(status IN ('open', 'doing'))",
            completed="count_if(status = 'done')",
            mean_days="avg(days_taken) FILTER (WHERE status = 'done')",
            reached="count_if(is_reached)",
            reach_rate=ratio("reached", "tasks"),
        )
    )


def staff_performance_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate contacts, calls, tasks, first-time tags and sales by staff member and week."""
    lake = Lake(spark, data_dir)
    is_call = "kind = 'activity' AND channel = 'call'"
    is_long_or_has_notes = f"(duration_s >= {MIN_CONVERSATION_SECONDS} OR {trim_to_null('body')} IS NOT NULL)"
    creation_flags = {
        "activities": "kind = 'activity'",
        "reached": f"kind = 'activity' AND {IS_REACHED}",
        "calls": is_call,
        "conversations": f"{is_call} AND outcome = 'answered' AND {is_long_or_has_notes}",
        "tasks_assigned": "kind = 'task'",
    }
    tags = (
        lake.crm("tag")
        .filter(f"{normal_email('staff_email')} IS NOT NULL")
        .dropna(subset=["customer_id", "tag"])
    )
    first_tags = first_per_key(tags, ["customer_id", "tag"], ["created_at", "item_id"])
    events = union_by_name(
        _with_staff_week(
            lake.crm("activity", "task"), "staff_email", "created_at", **creation_flags
        ),
        _with_staff_week(
            lake.crm("task"), "staff_email", "completed_at", tasks_completed="true"
        ),
        _with_staff_week(first_tags, "staff_email", "created_at", new_tags="true"),
        _with_staff_week(
            lake.orders.filter("is_active"),
            "seller_email",
            "created_on",
            orders_sold="true",
            net="net",
        ),
    )
    count_exprs = {
        name: f"count_if({name})"
        for name in (*creation_flags, "tasks_completed", "new_tags", "orders_sold")
    }
    weekly = events.groupBy(*STAFF_WEEK_KEY).agg(
        *cols(**count_exprs, revenue=money_total("net"))
    )
    return weekly.filter("activities + tasks_assigned + tasks_completed + new_tags > 0")
