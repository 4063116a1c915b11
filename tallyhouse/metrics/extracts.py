"""Reports built from governed metrics."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.arithmetic import ratio
from tallyhouse.functions.expressions import cols, map_lookup, over
from tallyhouse.model.lake import Lake
from tallyhouse.operators.ranking import with_rank
from tallyhouse.periods import DEFAULT_TODAY, Period
from tallyhouse.sources.constants import create_names_df
from tallyhouse.sources.tables import Warehouse

from .evaluate import compare_windows, compute_metrics, run_windowed_sql
from .windows import resolve_reporting_window

WEEKLY_REPORT_WINDOWS = (
    "wtd",
    "prev_wtd_same_span",
    "prev_week_full",
    "mtd",
    "prev_month_full",
)
WEEKLY_REPORT_METRICS = (
    "orders_count",
    "cancelled_orders",
    "net_sales",
    "gross_revenue",
    "discount_rate",
    "aov",
    "returning_customers",
    "returning_share",
    "new_customers",
    "return_count",
)
PROFIT_METRICS = (
    "orders_with_cogs",
    "cogs_coverage_pct",
    "net_sales_with_cogs",
    "gross_profit",
    "gross_margin_pct",
    "channel_net_profit",
)
SALES_BY_CUSTOMER_TYPE_SQL = """
    SELECT coalesce(c.customer_type, 'RETAIL') AS customer_type, count(*) AS order_count,
        count(DISTINCT o.customer_id) AS buyers, coalesce(sum(o.net), 0) AS net_sales
    FROM {orders} AS o LEFT JOIN {customers} AS c ON o.customer_id <=> c.customer_id
    WHERE o.scope_sales AND o.is_active AND o.order_date BETWEEN :window_start AND :window_end
    GROUP BY 1"""


def _resolve_windows(names: Sequence[str], today: date) -> dict[str, Period]:
    return {name: resolve_reporting_window(name, today) for name in names}


def report_metric_extracts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    today: date = DEFAULT_TODAY,
    metrics: Sequence[str] = WEEKLY_REPORT_METRICS,
    windows: Sequence[str] = WEEKLY_REPORT_WINDOWS,
) -> DataFrame:
    """Compute metrics for each reporting window. Defaults to the weekly report's sales and customer metrics.

    The published extract also includes each window's bounds and last order time, so consumers can check freshness.
    """
    published_metrics = list(dict.fromkeys([*metrics, "last_order_at"]))
    extract_df = compute_metrics(
        Lake(spark, data_dir), published_metrics, _resolve_windows(windows, today)
    )
    return (
        Warehouse(spark, out_dir)
        .publish("metric_extracts", extract_df)
        .select("window_name", *metrics)
    )


def profit_metric_extracts(
    spark: SparkSession,
    data_dir: str,
    *,
    today: date = DEFAULT_TODAY,
    windows: Sequence[str] = WEEKLY_REPORT_WINDOWS,
) -> DataFrame:
    """Compute the governed profit metrics for each reporting window, including the share of orders with known COGS."""
    return compute_metrics(
        Lake(spark, data_dir), PROFIT_METRICS, _resolve_windows(windows, today)
    )


def metric_trend(
    spark: SparkSession,
    data_dir: str,
    *,
    today: date = DEFAULT_TODAY,
    metrics: Sequence[str] = (
        "net_sales",
        "active_orders_count",
        "aov",
        "discount_rate",
    ),
    window: str = "last_365_days",
    grain: str = "week",
    by: Sequence[str] = ("channel_format",),
) -> DataFrame:
    """Compute a time series of metrics over a window. Defaults to a year of weekly sales per channel format."""
    trend_df = compute_metrics(
        Lake(spark, data_dir), metrics, _resolve_windows([window], today), by, grain
    )
    return trend_df.select("period", *by, *metrics)


def metric_breakdown(
    spark: SparkSession,
    data_dir: str,
    *,
    today: date = DEFAULT_TODAY,
    metrics: Sequence[str] = ("net_sales", "active_orders_count", "new_customers"),
    window: str = "last_365_days",
    by: Sequence[str] = ("source_code", "branch_code"),
    sort_by: str | None = None,
    ascending: bool = False,
    top: int | None = None,
) -> DataFrame:
    """Rank groups by a metric or dimension, optionally keeping only the `top` N.

    Defaults to the first metric in descending order. Nulls sort last and ties are broken by the `by` columns.
    """
    sort_by = sort_by or metrics[0]
    if sort_by not in (*metrics, *by):
        raise ValueError(
            f"cannot sort by {sort_by!r}, which is not among {[*metrics, *by]}"
        )
    metrics_df = compute_metrics(
        Lake(spark, data_dir), metrics, _resolve_windows([window], today), by
    )
    ranked_df = with_rank(
        metrics_df, [sort_by if ascending else f"{sort_by} DESC", *by]
    )
    return (
        ranked_df.filter("true" if top is None else f"rank <= {int(top)}")
        .select("rank", *by, *metrics)
        .orderBy("rank")
    )


def windowed_sql_report(
    spark: SparkSession,
    data_dir: str,
    *,
    today: date = DEFAULT_TODAY,
    query: str = SALES_BY_CUSTOMER_TYPE_SQL,
    window: str = "last_365_days",
) -> DataFrame:
    """Run a custom Spark SQL query over a reporting window. Defaults to a year of sales by customer type."""
    return run_windowed_sql(
        Lake(spark, data_dir), query, resolve_reporting_window(window, today), today
    )


def channel_period_comparison(
    spark: SparkSession, data_dir: str, *, today: date = DEFAULT_TODAY
) -> DataFrame:
    """Compare week-to-date net sales, order count and AOV by channel with the same days of the previous week."""
    lake = Lake(spark, data_dir)
    weeks = _resolve_windows(["wtd", "prev_wtd_same_span"], today).values()
    comparison_df = compare_windows(
        lake, ["net_sales", "active_orders_count", "aov"], *weeks, by=["source_code"]
    )
    # An unpartitioned window is safe here: only configured sources have sales orders, which bounds the row count.
    rank_window = over([], ["net_sales DESC", "source_code"])
    return comparison_df.filter(
        "active_orders_count + prev_active_orders_count > 0"
    ).select(
        *cols(
            "source_code",
            channel_format=map_lookup("source_code", lake.settings.channel_formats),
        ),
        *cols("net_sales", "active_orders_count AS order_count", "aov"),
        *cols(
            "prev_net_sales", "prev_active_orders_count AS prev_order_count", "prev_aov"
        ),
        *cols(
            sales_change="net_sales_change", sales_rank=f"row_number() {rank_window}"
        ),
    )


def target_pacing(
    spark: SparkSession, data_dir: str, *, today: date = DEFAULT_TODAY
) -> DataFrame:
    """Compare each branch's month-to-date gross sales with its target and forecast the month-end total."""
    lake = Lake(spark, data_dir)
    metrics = (
        "gross_revenue",
        "gmv_target",
        "gmv_pace_index",
        "gmv_month_end_forecast",
        "gmv_required_daily_run_rate",
    )
    pacing_df = compute_metrics(
        lake, metrics, _resolve_windows(["mtd"], today), by=["branch_code"]
    )
    branches_df = create_names_df(spark, "branch_code", lake.settings.branch_names)
    return branches_df.join(pacing_df, "branch_code", "left").select(
        *cols(
            "branch_code",
            actual="coalesce(gross_revenue, 0)",
            goal="gmv_target",
            attainment=f"coalesce({ratio('actual', 'goal')}, 0)",
            pace="gmv_pace_index",
            forecast="coalesce(gmv_month_end_forecast, 0)",
            daily_need="gmv_required_daily_run_rate",
        )
    )
