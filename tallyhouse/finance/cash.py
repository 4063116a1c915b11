"""Cash flow statement, cash forecast and surplus allocation."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Row, SparkSession

from tallyhouse.functions.arithmetic import total
from tallyhouse.functions.dates import month_label
from tallyhouse.functions.expressions import (
    FRAME_BEFORE_CURRENT_ROW,
    FRAME_TO_CURRENT_ROW,
    cols,
    over,
    named_struct,
)
from tallyhouse.model.lake import Lake
from tallyhouse.operators.intervals import find_interval_matches
from tallyhouse.operators.joins import (
    lookup_join,
    union_by_name,
    with_scalar_aggregates,
)
from tallyhouse.sources.scratch import stage
from tallyhouse.sources.settings import Settings, get_validity_period
from tallyhouse.sources.tables import Warehouse

from .accounts import is_cash, compute_monthly_balances, with_cash_line

IS_EXTERNAL = "NOT is_internal AND offset_account IS NOT NULL"


def extract_cash_flows(journal: DataFrame, settings: Settings) -> DataFrame:
    """Return one row per cash movement in the ledger, flagging transfers between cash accounts as internal."""
    flows = journal.filter(f"{is_cash('account')} AND debit + credit > 0").select(
        *cols(
            "account",
            "posting_date",
            "period_month",
            "voucher_no",
            "offset_account",
            direction="IF(debit > 0, 'inflow', 'outflow')",
            amount="IF(debit > 0, debit, credit)",
            is_internal=is_cash("offset_account"),
        )
    )
    return with_cash_line(stage(flows), "offset_account", settings)


def aggregate_monthly_flows(flows: DataFrame) -> DataFrame:
    """Sum inflows and outflows by month and cash flow line, keeping internal transfers separate."""
    return flows.groupBy("period_month", "cash_line", "is_internal").agg(
        *cols(
            inflow=total("amount", "direction = 'inflow'"),
            outflow=total("amount", "direction = 'outflow'"),
            net_flow="inflow - outflow",
            line_count="count(*)",
        )
    )


def cash_flow_statement(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Sum cash flows by month and cash flow line; write the movements and the statement pivoted by month."""
    lake = Lake(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    statement = aggregate_monthly_flows(
        warehouse.publish(
            "fact_cash_movements", extract_cash_flows(lake.journal, lake.settings)
        )
    )
    by_line = statement.select(*cols("*", month=month_label("period_month"))).groupBy(
        "cash_line", "is_internal"
    )
    warehouse.publish("cash_flow_statement", by_line.pivot("month").sum("net_flow"))
    return statement


def compute_closing_cash(journal: DataFrame) -> DataFrame:
    """Return each month's closing `balance`, summed over the cash accounts with postings in that month."""
    balances = compute_monthly_balances(journal.filter(is_cash("account")))
    return balances.groupBy("period_month").agg(*cols(balance=total("closing_balance")))


def project_cash_balances(lake: Lake) -> DataFrame:
    """Return the actual balance for each month with cash postings, and a forecast for each later budgeted month."""
    actual = stage(compute_closing_cash(lake.journal))
    planned = lake.settings.table("budget").groupBy(*cols(period_month="plan_month"))
    planned = planned.agg(
        *cols(
            **{
                f"planned_{direction}": total("planned", f"direction = '{direction}'")
                for direction in ("inflow", "outflow")
            }
        )
    )
    with_opening = with_scalar_aggregates(
        planned,
        actual,
        anchor="max(period_month)",
        opening="max_by(balance, period_month)",
    )
    cumulative_net_flow = f"sum(planned_inflow - planned_outflow) {over(['anchor'], ['period_month'], FRAME_TO_CURRENT_ROW)}"
    forecast = with_opening.filter("period_month > anchor").select(
        *cols("*", balance=f"opening + {cumulative_net_flow}")
    )
    return union_by_name(actual, forecast).selectExpr(
        "period_month",
        "IF(anchor IS NULL, 'actual', 'forecast') AS row_type",
        "planned_inflow",
        "planned_outflow",
        "balance",
    )


def cash_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report actual monthly cash balances and project the latest one forward using the budget."""
    return project_cash_balances(Lake(spark, data_dir))


def cash_policy(settings: Settings) -> list[Row]:
    """Return the cash allocation rules sorted by priority, nulls last."""
    return sorted(
        settings.rows("cash_policy"),
        key=lambda rule: (rule.priority is None, rule.priority or 0),
    )


def find_rules_after_remainder(settings: Settings) -> list[Row]:
    """Return rules that follow a remainder rule and overlap its validity period, during which they get no cash."""

    def periods_overlap(rule_a: Row, rule_b: Row) -> bool:
        later_start = max(rule_a.valid_from or date.min, rule_b.valid_from or date.min)
        return get_validity_period(rule_a).contains(
            later_start
        ) and get_validity_period(rule_b).contains(later_start)

    policy = cash_policy(settings)
    return [
        rule
        for index, rule in enumerate(policy)
        if any(
            prior_rule.rule_type == "remainder" and periods_overlap(prior_rule, rule)
            for prior_rule in policy[:index]
        )
    ]


def _allocation_amount(rule: str, available: str) -> str:
    return f"""CASE
        WHEN {rule}.rule_type IN ('fill_to_target', 'fixed') THEN least({available}, {rule}.amount)
        WHEN {rule}.rule_type = 'from_plan' THEN least({available}, {rule}.plan)
        WHEN {rule}.rule_type = 'pct_remaining' THEN {available} * {rule}.amount / 100
        WHEN {rule}.rule_type = 'remainder' THEN {available}
        ELSE 0 END"""


def allocate_surplus(monthly_cash: DataFrame, settings: Settings) -> DataFrame:
    """Return one row per month and active rule, with the rule's allocation under two methods.

    `sequential_amount` applies each rule to the cash remaining after prior rules, so a month's allocations sum to
    its cash. `allocated_amount` is the planning view: prior rules are evaluated against the full balance, and
    `fill_to_target` rules do not reduce the available cash, since that money stays in the bank.
    """
    active_rules = find_interval_matches(
        monthly_cash, settings.table("cash_policy"), "period_month"
    )
    outflows = (
        settings.table("budget")
        .filter("direction = 'outflow'")
        .groupBy("plan_month", "line_name")
    )
    plans = outflows.agg(*cols(plan=total("planned")))
    rule = named_struct(
        rule_type="rule_type",
        amount="double(coalesce(amount, 0))",
        plan="double(coalesce(plan, 0))",
    )
    steps = lookup_join(
        active_rules, plans, {"period_month": "plan_month", "fund": "line_name"}
    ).select(
        *cols(
            "period_month",
            step=f"row_number() {over(['period_month'], ['priority', 'config_no'])}",
        ),
        *cols("fund", cash="double(greatest(balance, 0))", rule=rule),
    )
    claimed_amount = f"""CASE WHEN rule.rule_type = 'from_plan' THEN rule.plan
        WHEN rule.rule_type IN ('fixed', 'pct_remaining') THEN {_allocation_amount("rule", "cash")} ELSE 0 END"""
    prior_window = over(["period_month"], ["step"], FRAME_BEFORE_CURRENT_ROW)
    prior_aggs = {
        "claimed": f"coalesce(sum({claimed_amount}) {prior_window}, 0)",
        "served": f"collect_list(rule) {prior_window}",
    }
    with_prior_rules = steps.select(*cols("*", **prior_aggs))
    unspent = f"aggregate(served, cash, (rest, earlier) -> rest - {_allocation_amount('earlier', 'rest')})"
    return with_prior_rules.select(*cols("*", unspent=unspent)).select(
        *cols("period_month", "step", "fund"),
        *cols(
            allocated_amount=_allocation_amount("rule", "greatest(cash - claimed, 0)")
        ),
        *cols(sequential_amount=_allocation_amount("rule", "unspent")),
    )


def cash_surplus_waterfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each month's closing cash to funds in cash policy priority order."""
    lake = Lake(spark, data_dir)
    return allocate_surplus(compute_closing_cash(lake.journal), lake.settings)
