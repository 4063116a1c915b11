"""Named reporting windows. Weeks start on Monday, and "to date" windows include the reporting date."""

from __future__ import annotations

import re
from datetime import date, timedelta

from tallyhouse.periods import Period, month_start, week_start, month_period


def resolve_reporting_window(name: str, today: date) -> Period:
    """Return the date range of a named window as of `today`. `last_N_days` includes `today`."""
    week_to_date = Period(week_start(today), today)
    named_windows = {
        "wtd": week_to_date,
        "prev_wtd_same_span": week_to_date.shifted(-7),
        "prev_week_full": Period(
            week_to_date.first - timedelta(7), week_to_date.first - timedelta(1)
        ),
        "prev_week_start_to_date": Period(week_to_date.first - timedelta(7), today),
        "mtd": Period(month_start(today), today),
        "mtd_before_as_of": Period(month_start(today), today - timedelta(1)),
        "month_full": month_period(today),
        "prev_month_full": month_period(today, -1),
    }
    if name in named_windows:
        return named_windows[name]
    if trailing_match := re.fullmatch(r"last_([1-9]\d*)_days", name):
        return Period(today - timedelta(int(trailing_match[1]) - 1), today)
    raise ValueError(
        f"unknown window {name!r}; use one of {list(named_windows)} or last_N_days"
    )
