"""SQL expressions for string cleaning, phone and email normalization, pattern matching and hash keys."""

from __future__ import annotations

from collections.abc import Mapping

from .expressions import case_when, literal

UNKNOWN = "Unknown"
UNKNOWN_KEY = f"md5('{UNKNOWN}')"
NULL_STRING = "CAST(NULL AS STRING)"
CALLING_CODE = "84"


def trim_to_null(text: str) -> str:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    return f"nullif(trim({text}), '')"


def normal_email(email: str) -> str:
    """Normalize an email address for comparison by trimming and lowercasing it."""
    return f"lower({trim_to_null(email)})"


def is_masked(phone: str) -> str:
    """Check whether a phone number is missing or masked with asterisks, as in marketplace data."""
    return f"coalesce({phone} = '' OR contains({phone}, '*'), true)"


def normal_phone(phone: str) -> str:
    """Normalize a phone number to national format with a leading 0; null if it is masked or has no digits."""
    cleaned_number = f"regexp_replace({phone}, '[^0-9+]', '')"
    national_number = f"regexp_replace({cleaned_number}, '^([+]{CALLING_CODE}|{CALLING_CODE}(?=.{{9}}))', '0')"
    return f"CASE WHEN NOT contains({phone}, '*') AND {phone} RLIKE '[0-9]' THEN {national_number} END"


def to_e164(national_number: str) -> str:
    """Convert a national phone number to E.164 format."""
    return f"regexp_replace({national_number}, '^0', '+{CALLING_CODE}')"


def matches_pattern(text: str, pattern: str) -> str:
    """Match the full string against a LIKE pattern, with `%` and `_` as wildcards and backslashes as literals."""
    escaped = pattern.replace("\\", "\\\\")
    return f"({text} LIKE {literal(escaped)})"


def first_pattern_value(text: str, patterns: Mapping[str, str | None]) -> str:
    """Return the value of the first matching pattern, or null if none match. Use `pattern_join` for long lists."""
    return case_when(
        (
            (matches_pattern(text, pattern), literal(value))
            for pattern, value in patterns.items()
        ),
        NULL_STRING,
    )


def member_key(natural_key: str, is_member: str = "true") -> str:
    """Hash a natural key into a stable dimension key. Unmatched and null keys map to the Unknown member."""
    return f"IF({is_member} AND {natural_key} IS NOT NULL, md5(string({natural_key})), {UNKNOWN_KEY})"


def surrogate_key(*parts: str) -> str:
    """Hash free-text parts into a stable key, length-prefixed to avoid collisions. A null first part maps to Unknown."""
    length_prefixed_parts = ", ".join(
        f"coalesce(length({part}), -1), {part}" for part in parts
    )
    return f"IF({parts[0]} IS NULL, {UNKNOWN_KEY}, md5(concat_ws('|', {length_prefixed_parts})))"


def hash_fraction(*parts: str) -> str:
    """Hash the parts to a deterministic value in [0, 1), for holdouts that must be stable across runs."""
    digest = f"md5(concat_ws('|', {', '.join(parts)}))"
    return f"(bigint(conv(left({digest}, 8), 16, 10)) / {16**8})"
