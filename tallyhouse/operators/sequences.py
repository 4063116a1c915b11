"""Skew-aware window calculations that distribute the rows of a hot key across tasks."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tallyhouse.functions.expressions import (
    FRAME_ALL_ROWS,
    FRAME_BEFORE_CURRENT_ROW,
    FRAME_TO_CURRENT_ROW,
    cols,
    is_in,
    over,
    named_struct,
)
from tallyhouse.sources.scratch import stage

OutputColumns = Mapping[str, str] | None

# A key with up to this many rows is processed as a single window partition.
HOT_KEY_ROW_THRESHOLD = 10_000
MAX_INLINE_KEYS = 10_000


def build_hot_key_predicate(
    df: DataFrame, keys: Sequence[str], largest_whole_key: int = HOT_KEY_ROW_THRESHOLD
) -> str:
    """Build a predicate that matches every key with more than `largest_whole_key` rows.

    False positives are possible. Returns an empty string if there are no hot keys.
    """
    if largest_whole_key == 0:
        return "true"
    key_hash = f"xxhash64({', '.join(keys)})"
    hot_keys = (
        df.groupBy(*cols(key_hash))
        .count()
        .filter(f"count > {largest_whole_key}")
        .take(MAX_INLINE_KEYS + 1)
    )
    if len(hot_keys) > MAX_INLINE_KEYS:
        return "true"
    return is_in(key_hash, (row[0] for row in hot_keys)) if hot_keys else ""


def apply_skew_aware_window(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    slice_by: str,
    *,
    running: OutputColumns = None,
    totals: OutputColumns = None,
    previous: OutputColumns = None,
    following: OutputColumns = None,
    last_seen: OutputColumns = None,
    largest_whole_key: int = HOT_KEY_ROW_THRESHOLD,
    is_hot: str | None = None,
) -> DataFrame:
    """Apply window functions partitioned by `keys` and sorted by `order`, splitting hot keys into slices.

    Rows are first counted per key to detect hot keys. `slice_by` splits a hot key into contiguous slices: it must be
    non-null and non-decreasing in `order`, like the date of a timestamp. Each slice is windowed independently and then
    corrected using one summary row per slice, so the result equals a plain window while the key spans many tasks.

    These keyword arguments map output column names to expressions:

    running    cumulative sum up to and including the current row, treating nulls as 0
    totals     sum over all rows of the key
    previous   value on the previous row (lag); it must be non-null, so wrap nullable values in a struct
    following  value on the next row (lead), with the same restriction
    last_seen  last non-null value on any earlier row

    The last three require an ascending `order` without nulls or ties. To skip the count, pass as `is_hot` the result
    of `build_hot_key_predicate` for the same rows or a superset of them.
    """
    sort_key = f"struct({', '.join(order)})"
    is_hot = (
        build_hot_key_predicate(df, keys, largest_whole_key)
        if is_hot is None
        else is_hot
    )
    row_window = ([*keys, "_keys", "_slice"] if is_hot else keys, order)
    slice_window = (["_keys"], ["_slice"])
    local_exprs = {}
    summary_exprs = {}
    carry_exprs = {}
    corrected_exprs = {}

    for name, value in (running or {}).items():
        local_exprs[name] = (
            f"coalesce(sum({value}) {over(*row_window, FRAME_TO_CURRENT_ROW)}, 0)"
        )
        summary_exprs[name] = f"sum({value})"
        carry_exprs[name] = (
            f"sum({name}) {over(*slice_window, FRAME_BEFORE_CURRENT_ROW)}"
        )
        corrected_exprs[name] = f"{local_exprs[name]} + coalesce(_carried.{name}, 0)"
    for name, value in (totals or {}).items():
        local_exprs[name] = f"sum({value}) {over(*row_window, FRAME_ALL_ROWS)}"
        summary_exprs[name] = f"sum({value})"
        carry_exprs[name] = f"sum({name}) {over(*slice_window, FRAME_ALL_ROWS)}"
        corrected_exprs[name] = f"coalesce(_carried.{name}, {local_exprs[name]})"
    for outputs, offset_func, boundary_func in (
        (previous, "lag", "max_by"),
        (following, "lead", "min_by"),
    ):
        for name, value in (outputs or {}).items():
            local_exprs[name] = f"{offset_func}({value}) {over(*row_window)}"
            summary_exprs[name] = f"{boundary_func}({value}, {sort_key})"
            carry_exprs[name] = f"{offset_func}({name}) {over(*slice_window)}"
            corrected_exprs[name] = f"coalesce({local_exprs[name]}, _carried.{name})"
    for name, value in (last_seen or {}).items():
        local_exprs[name] = (
            f"last({value}, true) {over(*row_window, FRAME_BEFORE_CURRENT_ROW)}"
        )
        summary_exprs[name] = (
            f"max_by({value}, {sort_key}) FILTER (WHERE ({value}) IS NOT NULL)"
        )
        carry_exprs[name] = (
            f"last({name}, true) {over(*slice_window, FRAME_BEFORE_CURRENT_ROW)}"
        )
        corrected_exprs[name] = f"coalesce({local_exprs[name]}, _carried.{name})"

    if not is_hot:
        return df.select(*cols("*", **local_exprs))
    # Wrap the keys in a struct to make the join null-safe, consistent with window partitioning.
    sliced = df.select(
        *cols(
            "*",
            _keys=f"struct({', '.join(keys)})",
            _slice=f"IF({is_hot}, {slice_by}, NULL)",
        )
    )
    corrections = (
        sliced.filter(is_hot)
        .groupBy("_keys", "_slice")
        .agg(*cols(**summary_exprs))
        .select(*cols("_keys", "_slice", _carried=named_struct(**carry_exprs)))
    )
    return sliced.join(corrections, ["_keys", "_slice"], "left").select(
        *cols(*df.columns, **corrected_exprs)
    )


def collapse_runs(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_cols: Sequence[str],
    slice_by: str,
    is_hot: str | None = None,
) -> DataFrame:
    """Collapse each key's consecutive rows with equal values (null-safe), so A, A, B, A gives three runs.

    Returns the first row of each run, with `previous` (a struct of the previous run's values) and `next_start`.
    `time_col` must be unique within a key.
    """
    state = f"struct({', '.join(value_cols)})"
    with_previous = apply_skew_aware_window(
        df, keys, [time_col], slice_by, previous={"previous": state}, is_hot=is_hot
    )
    run_starts = stage(with_previous.filter(f"NOT previous <=> {state}"))
    return apply_skew_aware_window(
        run_starts,
        keys,
        [time_col],
        slice_by,
        following={"next_start": time_col},
        is_hot=is_hot,
    )


def chain_durations(
    daily: DataFrame, keys: Sequence[str], start_col: str, days_col: str, end_col: str
) -> DataFrame:
    """Add end dates for queued durations: each begins on `start_col` or when the previous ends, whichever is later.

    The recurrence needs no loop: the end date follows from the cumulative duration plus the idle days so far, which
    are a running maximum. The input must have one row per key and day, which bounds the window partition size.
    """
    running_window = over(keys, [start_col], FRAME_TO_CURRENT_ROW)
    cumulative = daily.select(*cols("*", _queued=f"sum({days_col}) {running_window}"))
    end_epoch_day = f"max(unix_date({start_col}) - (_queued - {days_col})) {running_window} + _queued"
    return cumulative.selectExpr(
        "*", f"date_from_unix_date(try_cast({end_epoch_day} AS INT)) AS {end_col}"
    ).drop("_queued")
