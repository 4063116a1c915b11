"""Totals, breakdowns, trends and comparisons of governed metrics. Each model is aggregated once for all windows."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame

from tallyhouse.functions.arithmetic import ratio
from tallyhouse.functions.dates import in_period
from tallyhouse.functions.expressions import any_of, cols, literal, named_struct
from tallyhouse.model.lake import Lake
from tallyhouse.operators.joins import union_by_name
from tallyhouse.periods import Period

from .definitions import METRICS, MODELS, Formula, Measure

WINDOW_COLUMNS = ("window_name", "window_start", "window_end")
GRAINS = ("day", "week", "month", "quarter", "year")


def _resolve_dependencies(names: Iterable[str]) -> dict[str, Measure | Formula]:
    """Return the named metrics and their transitive dependencies in topological order."""
    resolved: dict[str, Measure | Formula] = {}
    for name in names:
        if name not in METRICS:
            raise ValueError(
                f"unknown metric {name!r}; the governed metrics are {sorted(METRICS)}"
            )
        if isinstance(METRICS[name], Formula):
            resolved |= _resolve_dependencies(METRICS[name].inputs)
        resolved[name] = METRICS[name]
    return resolved


def _explode_windows_expr(windows: Mapping[str, Period]) -> str:
    structs = (
        named_struct(**dict(zip(WINDOW_COLUMNS, map(literal, (name, *period)))))
        for name, period in windows.items()
    )
    return f"inline(array({', '.join(structs)}))"


def _aggregate_model(
    lake: Lake,
    model: str,
    aggregates: Mapping[str, str],
    windows: Mapping[str, Period],
    group_exprs: Mapping[str, str],
) -> DataFrame:
    span = Period(
        min(period.first for period in windows.values()),
        max(period.last for period in windows.values()),
    )
    model_df = MODELS[model].rows(lake, span)
    date_col = MODELS[model].day
    if missing_cols := [
        name for name in group_exprs if name not in (*model_df.columns, "period")
    ]:
        raise ValueError(
            f"{list(aggregates)} cannot be broken down by {missing_cols}, which {model} do not have"
        )
    filtered_df = model_df.filter(
        any_of(in_period(date_col, period) for period in windows.values())
    )
    exploded_df = filtered_df.selectExpr(
        "*", f"{date_col} AS _day", _explode_windows_expr(windows)
    )
    in_window_df = exploded_df.filter("_day BETWEEN window_start AND window_end")
    return in_window_df.groupBy(*cols(measured_in="window_name", **group_exprs)).agg(
        *cols(**aggregates)
    )


def compute_metrics(
    lake: Lake,
    metrics: Sequence[str],
    windows: Mapping[str, Period],
    by: Sequence[str] = (),
    grain: str | None = None,
) -> DataFrame:
    """Compute metrics, returning one row per window and group along with the window bounds.

    `by` lists dimension columns that must exist in every model involved, such as `source_code` or `branch_code`.
    Without `grain`, a group that occurs in any window appears in all of them. Setting `grain` produces a trend by
    also grouping on `period`, each row's date truncated to that grain.
    """
    if grain not in (None, *GRAINS):
        raise ValueError(f"unknown grain {grain!r}; use one of {GRAINS}")
    resolved = _resolve_dependencies(metrics)
    measures = {
        name: metric for name, metric in resolved.items() if isinstance(metric, Measure)
    }
    formulas = {
        name: metric.expression
        for name, metric in resolved.items()
        if isinstance(metric, Formula)
    }
    group_exprs = {column: f"`{column}`" for column in by}
    if grain:
        group_exprs["period"] = "_day" if grain == "day" else f"trunc(_day, '{grain}')"

    aggs_by_model = defaultdict(dict)
    for name, measure in measures.items():
        aggs_by_model[measure.model][name] = measure.aggregate
    if any(MODELS[model].needs_all_orders for model in aggs_by_model):
        lake = lake.with_orders_at_hand(*by)
    model_dfs = [
        _aggregate_model(lake, model, aggs, windows, group_exprs)
        for model, aggs in aggs_by_model.items()
    ]
    if not group_exprs:
        model_dfs.append(lake.spark.sql("SELECT string(NULL) AS measured_in"))
    exploded_df = union_by_name(*model_dfs).selectExpr(
        "*", _explode_windows_expr(windows)
    )
    same_window = "measured_in = window_name"
    exprs = {
        name: f"coalesce(max({name}) FILTER (WHERE {same_window}), {m.when_empty})"
        for name, m in measures.items()
    }
    df = (
        (exploded_df.filter(same_window) if grain else exploded_df)
        .groupBy(*WINDOW_COLUMNS, *group_exprs)
        .agg(*cols(**exprs))
    )
    return df.select(*cols("*", **formulas)).select(
        *WINDOW_COLUMNS, *group_exprs, *metrics
    )


def compare_windows(
    lake: Lake,
    metrics: Sequence[str],
    current: Period,
    previous: Period,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return one row per group with each metric, its `prev_` value and its relative `_change` (null if `prev_` is 0)."""
    agg_exprs = {}
    for name in metrics:
        curr, prev = (
            f"max({name}) FILTER (WHERE window_name = '{window}')"
            for window in ("current", "previous")
        )
        agg_exprs |= {
            name: curr,
            f"prev_{name}": prev,
            f"{name}_change": ratio(f"{curr} - {prev}", prev),
        }
    metrics_df = compute_metrics(
        lake, metrics, {"current": current, "previous": previous}, by
    )
    return metrics_df.groupBy(*by).agg(*cols(**agg_exprs))


def run_windowed_sql(lake: Lake, query: str, window: Period, today: date) -> DataFrame:
    """Run an ad hoc Spark SQL query against the same orders and window bounds that the metrics use.

    The query can select from `{orders}` and `{customers}`, and use `:window_start`, `:window_end` and `:today`.
    """
    query_params = {
        "window_start": window.first,
        "window_end": window.last,
        "today": today,
    }
    return lake.spark.sql(
        query, args=query_params, orders=lake.scoped_orders, customers=lake.customers
    )
