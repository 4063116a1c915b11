"""Rule-based selection of the next best sales action for each retail buyer."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.arithmetic import ratio
from tallyhouse.functions.dates import local_date
from tallyhouse.functions.expressions import (
    case_when,
    cols,
    first_label,
    is_true,
    literal,
    map_lookup,
    is_in,
)
from tallyhouse.model.lake import Lake
from tallyhouse.operators.nested import with_columns_evaluated_once
from tallyhouse.periods import DEFAULT_TODAY
from tallyhouse.sources.tables import Warehouse

from .metrics import build_purchase_history, with_purchase_cadence
from .segments import ACTIVE_DAYS, CHURN_DAYS, VALUE_GROUP

# Activity outcomes in which staff actually spoke to the customer.
SPOKEN_OUTCOMES = ("answered", "replied", "met")


class ActionRule(NamedTuple):
    """An action's SQL condition, its priority (1 is highest), and the number of average orders at stake."""

    applies: str
    priority: int
    orders_at_stake: str


_IS_HIGH_VALUE = f"({VALUE_GROUP} <> 'BRONZE' OR tagged_vip)"
# Rules are evaluated in order, and the first match is used.
ACTION_RULES = {
    "CALL_NOW": ActionRule(
        f"{_IS_HIGH_VALUE} AND recency_days > {ACTIVE_DAYS} AND recency_days <= {CHURN_DAYS}",
        1,
        "2",
    ),
    "REORDER_NUDGE": ActionRule(
        f"{_IS_HIGH_VALUE} AND purchase_signal = 'OVERDUE'", 3, "1"
    ),
    "REORDER_PREEMPT": ActionRule(
        f"{_IS_HIGH_VALUE} AND purchase_signal = 'DUE_SOON'", 4, "1"
    ),
    "WIN_BACK": ActionRule(f"{_IS_HIGH_VALUE} AND recency_days > {CHURN_DAYS}", 5, "3"),
    "MANUAL_RISK_REVIEW": ActionRule("tagged_risk", 2, "order_count"),
    "SECOND_ORDER": ActionRule(
        "order_count = 1 AND recency_days BETWEEN 15 AND 45", 6, "1"
    ),
    "HIGH_CANCEL_RISK": ActionRule("cancel_rate > 0.5 AND order_count >= 3", 7, "NULL"),
}


def build_retail_crm_flags(lake: Lake, today: date) -> DataFrame:
    """Return each retail customer's CRM tag flags and whether their latest activity reached them today."""
    reached_today = is_true(
        f"{local_date('created_at')} = {literal(today)} AND {is_in('outcome', SPOKEN_OUTCOMES)}"
    )
    flags = lake.crm("tag", "activity").groupBy("customer_id")
    flags = flags.agg(
        *cols(
            tagged_vip="bool_or(kind = 'tag' AND tag = 'vip')",
            tagged_risk="bool_or(kind = 'tag' AND tag = 'risk')",
            recently_reached=f"max_by({reached_today}, IF(kind = 'activity', struct(created_at, item_id), NULL))",
        )
    )
    return lake.retail_customer_ids.join(flags, "customer_id", "left").fillna(False)


def assign_actions(buyers: DataFrame, switched_off: Sequence[str] = ()) -> DataFrame:
    """Assign each buyer the first matching action, dropping those with no match or a `switched_off` action.

    `buyers` must include the purchase cadence columns and CRM flags.
    """
    if unknown := set(switched_off) - set(ACTION_RULES):
        raise ValueError(
            f"unknown action types {sorted(unknown)}; the playbook has {list(ACTION_RULES)}"
        )
    orders_at_stake = case_when(
        (f"action_type = '{name}'", rule.orders_at_stake)
        for name, rule in ACTION_RULES.items()
    )
    labeled = with_columns_evaluated_once(
        buyers,
        action_type=first_label(
            {name: rule.applies for name, rule in ACTION_RULES.items()}
        ),
    )
    return labeled.filter(
        is_in(
            "action_type", (name for name in ACTION_RULES if name not in switched_off)
        )
    ).select(
        *cols(
            "*",
            priority=map_lookup(
                "action_type",
                {name: rule.priority for name, rule in ACTION_RULES.items()},
                "INT",
            ),
            orders_at_stake=orders_at_stake,
            value_at_stake=ratio("orders_at_stake * lifetime_value", "order_count"),
        )
    )


def build_action_queue(
    lake: Lake,
    today: date,
    switched_off: Sequence[str] = (),
    history: DataFrame | None = None,
) -> DataFrame:
    """Build today's action queue. Pass `history` to reuse the lake's `build_purchase_history` result."""
    history = build_purchase_history(lake.orders) if history is None else history
    buyers = history.join(build_retail_crm_flags(lake, today), "customer_id")
    queue = assign_actions(with_purchase_cadence(buyers, literal(today)), switched_off)
    return queue.select(
        "customer_id", "action_type", "priority", "value_at_stake", "recently_reached"
    )


def publish_actions(
    lake: Lake, warehouse: Warehouse, today: date, switched_off: Sequence[str] = ()
) -> DataFrame:
    """Write and return today's action queue."""
    return warehouse.publish(
        "customer_actions", build_action_queue(lake, today, switched_off)
    )


def customer_action_queue(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    today: date = DEFAULT_TODAY,
    switched_off: Sequence[str] = (),
) -> DataFrame:
    """Choose the next sales action for each retail buyer. Buyers whose action is in `switched_off` are omitted."""
    return publish_actions(
        Lake(spark, data_dir), Warehouse(spark, out_dir), today, switched_off
    )
