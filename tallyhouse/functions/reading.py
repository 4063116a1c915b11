"""Parse JSON fields and spreadsheet cells into typed values. Invalid input becomes null instead of failing the job."""

from __future__ import annotations

from .arithmetic import MONEY_TYPE

_ISO_DATE_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"
_TIME_WITH_ZONE_PATTERN = r"\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}(:?\d{2})?)"
_DAY_FIRST_PATTERN = r"^(\d{1,2})/(\d{1,2})(?:/((?!0000)\d{4}))?\z"
_MAX_DIGITS = 18


def read_instant(text: str) -> str:
    """Parse an ISO 8601 timestamp with an explicit UTC offset."""
    return rf"CASE WHEN {text} RLIKE r'^{_ISO_DATE_PATTERN}[T ]{_TIME_WITH_ZONE_PATTERN}\z' THEN try_cast({text} AS TIMESTAMP_LTZ) END"


def read_date(text: str) -> str:
    """Parse a valid date in yyyy-mm-dd format."""
    return rf"CASE WHEN {text} RLIKE r'^{_ISO_DATE_PATTERN}\z' THEN try_cast({text} AS DATE) END"


def parse_day_first_date(text: str, default_year: int) -> str:
    """Parse a valid day/month/year date, using `default_year` if the year is omitted."""
    day, month, year = (
        f"regexp_extract({text}, r'{_DAY_FIRST_PATTERN}', {group})"
        for group in (1, 2, 3)
    )
    iso_date = f"concat_ws('-', coalesce(nullif({year}, ''), '{default_year}'), {month}, {day})"
    return f"CASE WHEN {text} RLIKE r'{_DAY_FIRST_PATTERN}' THEN try_cast({iso_date} AS DATE) END"


def parse_money(text: str) -> str:
    """Parse a monetary amount from a quoted or unquoted JSON number."""
    return f"try_cast({text} AS {MONEY_TYPE})"


def read_whole(text: str, result_type: str = "BIGINT") -> str:
    """Parse an integer from a quoted or unquoted JSON number: 2.0 becomes 2, and 2.5 becomes null."""
    return rf"try_cast(regexp_replace({text}, r'\.0+\z', '') AS {result_type})"


def parse_digits(cell: str) -> str:
    """Parse a cell's digits as an integer, ignoring other characters such as separators and currency symbols."""
    digits = f"regexp_replace({cell}, '[^0-9]', '')"
    fits_bigint = (
        f"octet_length({cell}) <= {_MAX_DIGITS} OR length({digits}) <= {_MAX_DIGITS}"
    )
    # Failed casts are slow even with try_cast, and cells without digits (e.g. a dash) are common.
    return f"CASE WHEN {cell} RLIKE '[0-9]' AND ({fits_bigint}) THEN try_cast({digits} AS BIGINT) END"


def read_number(cell: str) -> str:
    """Parse a manually entered integer from its digits, negating it if the cell starts with a minus sign."""
    return f"(IF(startswith({cell}, '-'), -1, 1) * {parse_digits(cell)})"
