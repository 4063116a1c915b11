"""Point-in-interval range joins that need no join key and avoid a cross join.

Time is divided into hierarchical bins of 1, 16, 256, ... days or microseconds. Each interval is decomposed into the
largest bins that fit inside it, at most 30 of each size, and each point probes the one bin of each size that contains
it. Every joined pair is a true match and appears exactly once. There is no bin width to tune, and an open-ended
interval costs no more than a long one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyhouse.functions.expressions import cols

from .joins import lookup_join

_STEP_BITS = 4
_STEP = 1 << _STEP_BITS
# Maps each data type to the SQL function that converts it to units since the Unix epoch, and the result's bit width.
_TIME_SCALES = {"date": ("unix_date", 32), "timestamp": ("unix_micros", 60)}


def _split_into_bins(intervals: DataFrame, epoch_func: str, bits: int) -> DataFrame:
    """Return one row per interval and `_bin` of 2 ** `_shift` units that fits inside it while its parent bin does not."""
    start = f"coalesce(bigint({epoch_func}(valid_from)), {-1 << bits - 1}L)"
    end_exclusive = f"coalesce(bigint({epoch_func}(valid_to)) + 1, {1 << bits - 1}L)"
    levels = intervals.selectExpr(
        "*", f"explode(sequence(0, {bits - 1}, {_STEP_BITS})) AS _shift"
    )
    bin_ranges = levels.select(
        *cols(
            "*",
            _low=f"-shiftright(-{start}, _shift)",
            _high=f"shiftright({end_exclusive}, _shift) - 1",
        )
    )
    boundary_bins = f"sequence(_low, least(_low + {_STEP}, _high)), sequence(greatest(_high - {_STEP}, _low), _high)"
    bins = bin_ranges.filter("_low <= _high").select(
        *cols("*", _bin=f"explode(array_union({boundary_bins}))")
    )
    return bins.filter(f"_bin & -{_STEP} < _low OR _bin | {_STEP - 1} > _high").drop(
        "_low", "_high"
    )


def find_interval_matches(
    points: DataFrame, intervals: DataFrame, time_expr: str, on: Sequence[str] = ()
) -> DataFrame:
    """Inner join each point to the intervals that contain its date or timestamp `time_expr` and match any keys in `on`.

    An interval runs from `valid_from` to `valid_to` inclusive, and a null bound is unbounded. Null points and
    intervals that end before they start match nothing.
    """
    epoch_func, bits = _TIME_SCALES[points.selectExpr(time_expr).dtypes[0][1]]
    levels = points.selectExpr(
        "*", f"explode(sequence(0, {bits - 1}, {_STEP_BITS})) AS _shift"
    )
    probes = levels.select(
        *cols("*", _bin=f"shiftright(bigint({epoch_func}({time_expr})), _shift)")
    )
    return lookup_join(
        probes,
        _split_into_bins(intervals, epoch_func, bits),
        [*on, "_shift", "_bin"],
        "inner",
    ).drop("_shift", "_bin")


def interval_join(
    facts: DataFrame,
    intervals: DataFrame,
    time_expr: str,
    on: Sequence[str] = (),
    how: str = "left",
) -> DataFrame:
    """Apply `find_interval_matches` to a large table, once per distinct point. Unmatched facts are kept by default."""
    points = facts.select(*cols(*on, _point=time_expr)).distinct()
    return lookup_join(
        facts,
        find_interval_matches(points, intervals, "_point", on),
        {**dict(zip(on, on)), time_expr: "_point"},
        how,
    )
