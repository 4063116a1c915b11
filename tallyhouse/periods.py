"""The business calendar: the shop's time zone, the reporting date and the periods derived from it."""

from __future__ import annotations

from calendar import monthrange
from datetime import date, datetime, time, timedelta, timezone
from typing import NamedTuple

UTC_OFFSET_HOURS = 7

# Default reporting date. Jobs never read the system clock, so runs are reproducible.
DEFAULT_TODAY = date(2026, 6, 17)

CLOSED_MONTHS = 24


class Period(NamedTuple):
    """An inclusive date range; a bound of None is unbounded."""

    first: date | None
    last: date | None

    def contains(self, day: date) -> bool:
        return (self.first or date.min) <= day <= (self.last or date.max)

    def shifted(self, days: int) -> Period:
        return Period(self.first + timedelta(days), self.last + timedelta(days))

    def previous(self) -> Period:
        """Return the period of the same length that ends the day before this one starts."""
        return self.shifted(-(self.last - self.first).days - 1)


def start_of_day(day: date) -> datetime:
    """Return local midnight at the start of the day."""
    return datetime.combine(day, time.min, timezone(timedelta(hours=UTC_OFFSET_HOURS)))


def end_of_day(day: date) -> datetime:
    """Return local midnight at the end of the day. For the reporting date, this serves as the current time."""
    return start_of_day(day + timedelta(1))


def add_months(day: date, months: int) -> date:
    """Add months to a date, clamping to the last day of the target month."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return date(year, month + 1, min(day.day, monthrange(year, month + 1)[1]))


def month_start(day: date, month_offset: int = 0) -> date:
    return add_months(day.replace(day=1), month_offset)


def week_start(day: date) -> date:
    return day - timedelta(day.weekday())


def month_period(day: date, month_offset: int = 0) -> Period:
    return Period(
        month_start(day, month_offset),
        month_start(day, month_offset + 1) - timedelta(1),
    )


def trailing_days(today: date, days: int) -> Period:
    """Return the last `days` full days, ending yesterday."""
    return Period(today - timedelta(days), today - timedelta(1))


def closed_months(today: date, months: int = CLOSED_MONTHS) -> Period:
    """Return the last `months` full calendar months before the current one."""
    return Period(month_start(today, -months), month_start(today) - timedelta(1))


def reporting_years(today: date) -> Period:
    """Return the period shown in trend reports: the year to date and the two previous full years."""
    return Period(date(today.year - 2, 1, 1), today)
