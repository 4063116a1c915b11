"""Cash budget vs. actuals, and budget suggestions for the next month."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from tallyhouse.functions.arithmetic import ratio, total
from tallyhouse.functions.dates import month_start_of, month_diff, in_period
from tallyhouse.functions.expressions import case_when, cols, first_label, literal
from tallyhouse.model.lake import Lake
from tallyhouse.operators.joins import lookup_join, union_by_name
from tallyhouse.periods import DEFAULT_TODAY, Period, month_start
from tallyhouse.session import run_concurrently
from tallyhouse.sources.settings import Settings
from tallyhouse.sources.tables import Warehouse

from .accounts import with_cash_line
from .cash import IS_EXTERNAL, extract_cash_flows

BUDGET_ITEM_KEY = ("line_name", "direction", "item_type")
TRAILING_AVERAGE_MONTHS = 3


def compare_budget(flows: DataFrame, settings: Settings) -> DataFrame:
    """Return planned and actual amounts per month, direction and item.

    An item is a recurring budget item or, for unmatched flows, the offset account.
    """
    recurring = settings.table("budget").filter("item_type = 'recurring'")
    items = recurring.groupBy(
        *cols(
            "plan_month",
            plan_direction="direction",
            item="coalesce(account, line_name)",
        )
    )
    items = items.agg(
        *cols(planned=total("planned"), by_account="bool_or(account IS NOT NULL)")
    )
    actuals = flows.filter(IS_EXTERNAL).groupBy(
        "period_month", "direction", "offset_account", "cash_line"
    )
    join_condition = """plan_month = period_month AND plan_direction = direction
        AND IF(by_account, startswith(offset_account, item), cash_line = item)"""
    # Safe to broadcast: the items come from settings, whose row count is validated.
    matched = actuals.agg(*cols(actual="sum(amount)")).join(
        broadcast(items), expr(join_condition), "left"
    )
    combined = union_by_name(
        matched.select(
            *cols(
                "period_month",
                "direction",
                "actual",
                item="coalesce(item, offset_account)",
            )
        ),
        items.selectExpr(
            "plan_month AS period_month",
            "plan_direction AS direction",
            "item",
            "planned",
        ),
    )
    return combined.groupBy("period_month", "direction", "item").agg(
        *cols(
            planned=total("planned"),
            actual=total("actual"),
            variance=f"{total('actual')} - {total('planned')}",
            attainment=ratio(total("actual"), total("planned")),
            coverage=first_label(
                {
                    "actual_only": "count(planned) = 0",
                    "budget_only": "count(actual) = 0",
                },
                "both",
            ),
        )
    )


def budget_vs_actual(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compare the recurring budget with actual cash flows, and write unbudgeted flows to a separate table."""
    lake = Lake(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    comparison = compare_budget(
        extract_cash_flows(lake.journal, lake.settings), lake.settings
    )
    comparison = warehouse.publish("budget_vs_actual", comparison)
    unbudgeted = comparison.filter("coverage = 'actual_only'")
    unbudgeted = unbudgeted.selectExpr(
        "period_month", "direction", "item AS account", "actual"
    )
    warehouse.publish("unbudgeted_flows", unbudgeted)
    return comparison


def suggest_budget(flows: DataFrame, settings: Settings, today: date) -> DataFrame:
    """Return one row per budget item with a suggested amount for next month.

    Recurring items use their trailing monthly average, and reserves the monthly contribution needed to reach their
    goal. One-off items get 0, or null in the month they are due so that the planner can enter the amount.
    """
    trailing_period = Period(
        month_start(today, 1 - TRAILING_AVERAGE_MONTHS), month_start(today)
    )
    recent_flows = flows.filter(
        f"{IS_EXTERNAL} AND {in_period('period_month', trailing_period)}"
    ).groupBy("direction", "cash_line")
    max_aggs = {
        name: f"max({name})" for name in ("account", "goal", "goal_month", "plan_month")
    }
    items = (
        settings.table("budget")
        .groupBy(*BUDGET_ITEM_KEY)
        .agg(*cols(**max_aggs, saved=total("planned")))
    )
    items = with_cash_line(items, "account", settings).select(
        *cols(
            *items.columns,
            cash_line="IF(account IS NULL, line_name, cash_line)",
            accumulated="IF(item_type = 'reserve', saved, NULL)",
            gap="IF(item_type = 'reserve', greatest(goal - saved, 0), NULL)",
        )
    )
    monthly_contribution = ratio("gap", month_diff("plan_month", "goal_month"))
    suggestion = case_when(
        [
            (
                "item_type = 'recurring'",
                f"coalesce(recent_flow, 0) / {TRAILING_AVERAGE_MONTHS}",
            ),
            (
                "item_type = 'reserve'",
                f"IF(goal IS NULL, NULL, {monthly_contribution})",
            ),
            (
                f"{month_start_of('goal_month')} = {literal(month_start(today, 1))}",
                "NULL",
            ),
        ],
        "0",
    )
    return lookup_join(
        items,
        recent_flows.agg(*cols(recent_flow="sum(amount)")),
        ["direction", "cash_line"],
    ).select(
        *cols(*BUDGET_ITEM_KEY, suggestion=suggestion),
        "accumulated",
        "gap",
        "goal",
        "goal_month",
    )


def budget_suggestions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    today: date = DEFAULT_TODAY,
) -> DataFrame:
    """Export next month's suggested budget as CSV for the spreadsheet and write reserve status. Plans are unchanged."""
    lake = Lake(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    items = suggest_budget(
        extract_cash_flows(lake.journal, lake.settings), lake.settings, today
    )
    items = warehouse.publish("budget_suggestions", items)
    reserves = items.filter("item_type = 'reserve'").withColumnRenamed(
        "suggestion", "monthly_need"
    )
    run_concurrently(
        spark,
        lambda: warehouse.export_csv(
            "budget_suggestion_sheet", items.select(*BUDGET_ITEM_KEY, "suggestion")
        ),
        lambda: warehouse.publish(
            "reserve_status",
            reserves.select(*cols("*", progress=ratio("accumulated", "goal"))),
        ),
    )
    return items.drop("goal", "goal_month")
