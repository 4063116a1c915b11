"""Target attainment for any cycle and scope (branch, seller, product, team or channel)."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.finance.cogs import PREFERRED_COST, compute_cogs
from tallyhouse.finance.orders import GROSS_PROFIT, with_order_amounts
from tallyhouse.functions.arithmetic import ratio
from tallyhouse.functions.expressions import all_of, case_when, cols, literal
from tallyhouse.functions.text import trim_to_null
from tallyhouse.model.lake import Lake
from tallyhouse.model.orders import deduplicate_by_order_code, explode_order_lines
from tallyhouse.operators.joins import (
    lookup_join,
    with_shuffle_hint,
    union_by_name,
    with_scalar_aggregates,
)
from tallyhouse.periods import DEFAULT_TODAY
from tallyhouse.sources.scratch import stage, stage_all
from tallyhouse.star.channels import with_channel
from tallyhouse.star.teams import get_valid_memberships, with_team
from tallyhouse.workbooks.grid import SHEET_ROW_KEY
from tallyhouse.workbooks.targets import (
    REPORTED_METRICS,
    SCOPES,
    validate_targets,
    expand_target_cycles,
)

# Normalized join keys for each scope, on the target side and the order side. A null target scope is a wildcard.
TARGET_SCOPES = {
    "in_branch": "nullif(branch, 'ALL')",
    "by_staff": "nullif(lower(staff), 'all')",
    "of_sku": "nullif(sku, 'ALL')",
    "in_team": "nullif(upper(team), 'ALL')",
    "on_channel": "nullif(upper(channel), 'ALL')",
}
ORDER_SCOPES = {
    "in_branch": "branch_code",
    "by_staff": "seller",
    "in_team": "team",
    "on_channel": "upper(channel_name)",
}
# Aggregates over the sales in a scope: the four target metrics and the count of orders with unknown profit.
METRICS = {
    "gmv": "sum(double(gross))",
    "net_revenue": "sum(double(net))",
    "orders": "count(*)",
    "profit": f"sum({GROSS_PROFIT})",
    "uncosted": f"count_if({GROSS_PROFIT} IS NULL)",
}


def combine_targets(lake: Lake) -> DataFrame:
    """Union the target sheet cycles, keyed by sheet row, with the `scoped_targets` feed, keyed by `target_id`."""
    target_cols = (
        "cycle_start",
        "cycle_end",
        "cycle_type",
        "metric",
        *SCOPES,
        "team",
        "channel",
        "target_value",
    )
    scope_exprs = {
        scope: f"coalesce({trim_to_null(scope)}, 'ALL')"
        for scope in (*SCOPES, "team", "channel")
    }
    combined = union_by_name(
        expand_target_cycles(validate_targets(lake.raw("sheet_rows"))),
        lake.raw("scoped_targets"),
    )
    normalized_exprs = {
        **{name: name for name in target_cols},
        **scope_exprs,
        "metric": "lower(trim(metric))",
    }
    return combined.select(*cols(*SHEET_ROW_KEY, "target_id", **normalized_exprs))


def aggregate_daily_sales(lake: Lake) -> DataFrame:
    """Aggregate `METRICS` over active sales orders by day and scope, at both order level and SKU level."""
    costs = stage(
        compute_cogs(lake.moves, lake.invoice_lines).select(
            *cols("order_code", "sku", cogs=PREFERRED_COST)
        )
    )
    sales = with_channel(
        with_team(lake.sales_orders.filter("is_active"), get_valid_memberships(lake)),
        lake.settings,
    )
    sales = sales.select(
        *cols(
            "order_id",
            "order_date",
            "gross",
            "net",
            "total",
            "line_items",
            **ORDER_SCOPES,
        )
    )
    order_totals = with_order_amounts(
        sales.drop("line_items"), costs.drop("sku"), among=lake.orders
    )

    lines = (
        explode_order_lines(sales)
        .filter("sku IS NOT NULL")
        .groupBy("order_id", "sku", "order_date", *ORDER_SCOPES)
    )
    lines = lines.agg(
        *cols(gross="sum(amount + coalesce(discount, 0))", net="sum(line_net)")
    )
    line_costs = lookup_join(
        costs,
        with_shuffle_hint(
            deduplicate_by_order_code(lake.orders).select("order_code", "order_id")
        ),
        "order_code",
        "inner",
    )
    combined = union_by_name(
        order_totals, lines.join(line_costs, ["order_id", "sku"], "left")
    )
    return combined.groupBy(*cols("order_date", *ORDER_SCOPES, of_sku="sku")).agg(
        *cols(**METRICS)
    )


def _date_bucket(date_expr: str) -> str:
    """Return a SQL expression for the index of the 32-day bucket that contains a date."""
    return f"shiftright(unix_date({date_expr}), 5)"


def compute_actuals(
    target_ranges: DataFrame, daily_sales: DataFrame, today: date
) -> DataFrame:
    """Aggregate `METRICS` for each combination of date range and scopes that has sales.

    Daily sales are replicated once per wildcard scope pattern used by the targets, of which there are at most 32.
    Each range is exploded into the date buckets it overlaps, so it joins only to sales with the same scopes and bucket.
    """
    wildcard_patterns = target_ranges.selectExpr(
        *(f"{scope} IS NULL AS {scope}" for scope in TARGET_SCOPES)
    ).distinct()
    exploded = with_scalar_aggregates(
        daily_sales, wildcard_patterns, used="collect_list(struct(*))"
    ).selectExpr("*", "explode(used) AS open")
    matches_pattern = all_of(
        [
            "open.of_sku = (of_sku IS NULL)",
            *(f"open.{name} OR {name} IS NOT NULL" for name in ORDER_SCOPES),
        ]
    )
    group_cols = cols(
        "order_date",
        **{name: f"IF(open.{name}, NULL, {name})" for name in TARGET_SCOPES},
    )
    agg_exprs = cols(**{name: f"sum({name})" for name in METRICS})
    sales = (
        exploded.filter(matches_pattern)
        .groupBy(*group_cols)
        .agg(*agg_exprs)
        .select(*cols("*", stretch=_date_bucket("order_date")))
    )
    end_date = f"least(cycle_end, {literal(today)})"
    bucketed_cols = cols(
        "*",
        stretch=f"explode(sequence({_date_bucket('cycle_start')}, {_date_bucket(end_date)}))",
    )
    joined = lookup_join(
        target_ranges.select(*bucketed_cols),
        with_shuffle_hint(sales),
        ["stretch", *TARGET_SCOPES],
        "inner",
        nulls_match=True,
    )
    return (
        joined.filter(f"order_date BETWEEN cycle_start AND {end_date}")
        .groupBy(*target_ranges.columns)
        .agg(*agg_exprs)
    )


def target_attainment(
    spark: SparkSession, data_dir: str, *, today: date = DEFAULT_TODAY
) -> DataFrame:
    """Compare each target whose cycle has started with the active sales orders in its scope.

    Profit is the gross profit of orders with a known cost, and is null if there are orders but none has a known cost.
    `uncosted_orders` counts the orders without one. A target with an unknown metric is kept with a null `actual`.
    """
    lake = Lake(spark, data_dir, line_items=["sku", "discount", "amount"])
    lake = lake.with_orders_at_hand("seller_email", "tags", "line_items")
    targets, daily_sales = stage_all(
        combine_targets(lake).filter(f"cycle_start <= {literal(today)}"),
        aggregate_daily_sales(lake),
    )
    scoped_targets = targets.select(*cols("*", **TARGET_SCOPES))
    target_ranges = (
        scoped_targets.filter("cycle_start <= cycle_end")
        .select(*TARGET_SCOPES, "cycle_start", "cycle_end")
        .distinct()
    )
    actual_exprs = {name: f"coalesce({name}, 0)" for name in REPORTED_METRICS} | {
        "profit": "IF(orders > 0, profit, 0)"
    }
    return lookup_join(
        scoped_targets,
        compute_actuals(target_ranges, daily_sales, today),
        target_ranges.columns,
        nulls_match=True,
    ).select(
        *cols(
            *targets.columns,
            actual=case_when(
                (f"metric = {literal(name)}", expr)
                for name, expr in actual_exprs.items()
            ),
            attainment=ratio("actual", "target_value"),
            uncosted_orders="IF(metric = 'profit', coalesce(uncosted, 0), NULL)",
        )
    )
