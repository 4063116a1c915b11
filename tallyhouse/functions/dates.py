"""SQL expressions for local dates and times, computed from epoch time to be independent of the session time zone."""

from __future__ import annotations

from tallyhouse.periods import UTC_OFFSET_HOURS, Period

from .expressions import all_of, literal

UNKNOWN_DATE_KEY = 19000101
BUSINESS_DAY_START_HOUR = 6


def _units_since_epoch(
    instant: str, unit_seconds: int, offset_hours: int = UTC_OFFSET_HOURS
) -> str:
    return f"floor((unix_seconds({instant}) + {offset_hours * 3600}) / {unit_seconds})"


def local_date(instant: str, offset_hours: int = UTC_OFFSET_HOURS) -> str:
    """Return the date of a timestamp in the shop's time zone."""
    return (
        f"date_from_unix_date(int({_units_since_epoch(instant, 86400, offset_hours)}))"
    )


def utc_date(instant: str) -> str:
    """Return the UTC date of a timestamp, which is used to partition the raw lake."""
    return local_date(instant, 0)


def business_day(instant: str, starts_at: int = BUSINESS_DAY_START_HOUR) -> str:
    """Return the business date of a timestamp. By default, a snapshot taken at 03:00 belongs to the previous day."""
    return local_date(instant, UTC_OFFSET_HOURS - starts_at)


def local_hour(instant: str) -> str:
    """Return the hour of day (0-23) in the shop's time zone."""
    return f"int(pmod({_units_since_epoch(instant, 3600)}, 24))"


def date_key(day: str) -> str:
    """Return the yyyymmdd key for a date, or the Unknown member's key if the date is null."""
    return f"coalesce(year({day}) * 10000 + month({day}) * 100 + day({day}), {UNKNOWN_DATE_KEY})"


def time_key(instant: str) -> str:
    """Return the local time of day as an hhmm key."""
    return f"({local_hour(instant)} * 100 + int(pmod({_units_since_epoch(instant, 60)}, 60)))"


def hours_between(start: str, end: str) -> str:
    """Count the hour boundaries crossed between two timestamps, e.g. 1 from 10:59 to 11:01."""
    return f"({_units_since_epoch(end, 3600)} - {_units_since_epoch(start, 3600)})"


def seconds_between(start: str, end: str) -> str:
    """Return the fractional seconds elapsed between two timestamps."""
    return f"((unix_micros({end}) - unix_micros({start})) / 1e6)"


def month_start_of(day: str) -> str:
    """Truncate a date to the first day of its month."""
    return f"trunc({day}, 'month')"


def week_start_of(day: str) -> str:
    """Truncate a date to the Monday of its week."""
    return f"trunc({day}, 'week')"


def month_label(day: str) -> str:
    """Format a date as yyyy-mm."""
    return f"substring_index(string({day}), '-', 2)"


def month_diff(start: str, end: str) -> str:
    """Count the month boundaries crossed between two dates, e.g. 1 from 31 January to 1 February."""
    return f"((year({end}) - year({start})) * 12 + month({end}) - month({start}))"


def in_period(day: str, period: Period) -> str:
    """Check whether a date falls within a period, bounds included."""
    bounds = {">=": period.first, "<=": period.last}
    return all_of(
        f"{day} {comparison} {literal(bound)}"
        for comparison, bound in bounds.items()
        if bound is not None
    )
