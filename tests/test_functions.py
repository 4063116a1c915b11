from __future__ import annotations

import math
from datetime import date
from decimal import Decimal
from fractions import Fraction

import pytest

from tallyhouse import periods
from tallyhouse.functions import arithmetic, dates, reading, text
from tallyhouse.functions.expressions import first_label, literal, map_lookup, is_in
from tallyhouse.metrics.windows import resolve_reporting_window

from .shop import at


@pytest.fixture
def check(spark):
    """Return a helper that checks an expression builder against a mapping of inputs to expected results.

    Each input is a single argument or a tuple of arguments.
    """

    def assert_results(build_expr, cases: dict) -> None:
        exprs = (
            build_expr(*map(literal, args if isinstance(args, tuple) else (args,)))
            for args in cases
        )
        row = (
            spark.range(1)
            .selectExpr(*(f"{expr} AS c{n}" for n, expr in enumerate(exprs)))
            .toArrow()
            .to_pylist()[0]
        )
        assert dict(zip(cases, row.values())) == cases

    return assert_results


def test_literals_round_trip(check):
    values = [
        "it's",
        "back\\slash",
        "\\'",
        "${env:HOME}",
        "\\u0041",
        "a\nb",
        "%_",
        "đ🙂",
        "",
        "' OR true --",
    ]
    values += [
        True,
        -7,
        2**40,
        0.1,
        Decimal("-12.50"),
        date(2024, 2, 29),
        at("2026-06-17 23:59"),
    ]
    check(lambda value: value, {value: value for value in values})


def test_lookups_handle_empty_config(check):
    check(lambda value: map_lookup(value, {}), {"a": None})
    check(lambda value: is_in(value, []), {"a": False, None: None})
    check(lambda value: first_label({}, "default"), {"a": "default"})


def test_map_lookup_returns_null_for_null_key_in_large_mapping(spark):
    keys_df = spark.range(2).selectExpr("nullif(id, 0) AS key")
    assert [
        row[0]
        for row in keys_df.selectExpr(
            map_lookup("key", {n: n for n in range(100)}, "INT")
        ).collect()
    ] == [None, 1]


def test_phone_normalization_and_mask_detection(check):
    equivalent_phones = ["0901 234 567", "(+84) 901.234.567", "84901234567"]
    invalid_phones = ["", "09****67", "none", None]
    check(
        text.normal_phone,
        dict.fromkeys(equivalent_phones, "0901234567")
        | dict.fromkeys(invalid_phones)
        | {"8412": "8412"},
    )
    check(text.is_masked, {None: True, "": True, "0*": True, "none": False})


def test_patterns_match_full_string_and_treat_backslash_as_literal(check):
    patterns = {"a\\b": "slash", "re_rder": "one", "%promo%": "any", "%": "rest"}
    cases = {
        "a\\b": "slash",
        "reorder": "one",
        "reorders": "rest",
        "x\npromo": "any",
        None: None,
    }
    check(lambda value: text.first_pattern_value(value, patterns), cases)


def test_surrogate_keys_do_not_collide_for_similar_tuples(spark):
    natural_keys = [
        ("a|", "b"),
        ("a", "|b"),
        ("a", None),
        ("a", ""),
        ("Unknown", None),
        (None, "a"),
    ]
    surrogate_keys = (
        spark.range(1)
        .selectExpr(
            *(text.surrogate_key(*map(literal, pair)) for pair in natural_keys),
            text.UNKNOWN_KEY,
        )
        .first()
    )
    assert len(set(surrogate_keys)) == len(natural_keys)
    assert surrogate_keys[-2] == surrogate_keys[-1]


def test_local_date_and_time_boundaries(check):
    before = at("2026-06-16 23:59")
    after = at("2026-06-17 00:00")
    check(
        dates.local_date,
        {
            before: date(2026, 6, 16),
            after: date(2026, 6, 17),
            at("1969-12-31"): date(1969, 12, 31),
        },
    )
    check(
        dates.business_day,
        {
            at("2026-06-17 05:59"): date(2026, 6, 16),
            at("2026-06-17 06:00"): date(2026, 6, 17),
        },
    )
    check(
        dates.hours_between,
        {(before, after): 1, (after, before): -1, (after, at("2026-06-17 00:59")): 0},
    )
    check(dates.time_key, {before: 2359, after: 0})


def test_parses_numbers_dates_and_timestamps(check):
    check(
        reading.read_number,
        {
            "-1.200 ₫": -1200,
            "1-2": 12,
            "-": None,
            "9" * 18: 10**18 - 1,
            "0" + "1" * 18: None,
        },
    )
    check(
        reading.read_date,
        {
            "2024-02-29": date(2024, 2, 29),
            "2026-02-29": None,
            "2026-6-1": None,
            "0000-01-01": None,
        },
    )
    check(
        reading.read_whole, {"2": 2, "2.0": 2, "2.5": None, "n/a": None, "9" * 20: None}
    )
    check(
        reading.read_instant,
        {
            "2026-06-17T05:00:00Z": at("2026-06-17"),
            "2026-06-17T05:00:00": None,
            "2026": None,
        },
    )
    day_first_cases = {
        "3/6": date(2026, 6, 3),
        "03/06/2025": date(2025, 6, 3),
        "31/4": None,
        "3/6/25": None,
    }
    check(lambda cell: reading.parse_day_first_date(cell, 2026), day_first_cases)


def test_rounded_division_is_exact(check):
    pairs = [
        (5, 2),
        (-5, 2),
        (5, -2),
        (7, 3),
        (0, 4),
        (10**15 // 2 - 1, 10**15),
        (Decimal("0.15"), Decimal("0.10")),
    ]
    quotients = {pair: Fraction(pair[0]) / Fraction(pair[1]) for pair in pairs}
    expected = {
        pair: math.copysign(math.floor(abs(q) + Fraction(1, 2)), q)
        for pair, q in quotients.items()
    }
    check(arithmetic.divide_rounded, expected | {(1, 0): None})


def test_compare_ratio_is_exact_and_handles_negative_denominators(check):
    cases = {
        (Decimal("0.30"), Decimal("3.00")): False,
        (11, 100): True,
        (-11, -100): True,
        (11, -100): False,
        (1, 0): None,
    }
    check(
        lambda numerator, denominator: arithmetic.compare_ratio(
            numerator, denominator, ">", 0.1
        ),
        cases,
    )


def test_ntile_from_rank_matches_builtin_ntile(spark):
    ranks_df = spark.sql(
        "SELECT id AS size, explode(sequence(1, id)) AS rank FROM range(1, 18)"
    )
    comparison_df = ranks_df.selectExpr(
        arithmetic.ntile_from_rank("rank", "size", 5),
        "ntile(5) OVER (PARTITION BY size ORDER BY rank)",
    )
    assert all(actual == expected for actual, expected in comparison_df.collect())


def test_period_arithmetic():
    today = date(2024, 3, 31)
    assert periods.add_months(today, -1) == date(2024, 2, 29)
    assert periods.closed_months(today) == (date(2022, 3, 1), date(2024, 2, 29))
    assert periods.trailing_days(today, 7).previous() == (
        date(2024, 3, 17),
        date(2024, 3, 23),
    )


@pytest.mark.parametrize(
    ("name", "first", "last"),
    [
        ("wtd", "2025-12-29", "2026-01-02"),
        ("prev_wtd_same_span", "2025-12-22", "2025-12-26"),
        ("prev_week_full", "2025-12-22", "2025-12-28"),
        ("prev_week_start_to_date", "2025-12-22", "2026-01-02"),
        ("mtd", "2026-01-01", "2026-01-02"),
        ("mtd_before_as_of", "2026-01-01", "2026-01-01"),
        ("month_full", "2026-01-01", "2026-01-31"),
        ("prev_month_full", "2025-12-01", "2025-12-31"),
        ("last_3_days", "2025-12-31", "2026-01-02"),
    ],
)
def test_reporting_windows_across_year_boundary(name, first, last):
    assert tuple(map(str, resolve_reporting_window(name, date(2026, 1, 2)))) == (
        first,
        last,
    )


@pytest.mark.parametrize("key", ["concat('é', id)", "id"])
def test_map_lookup_handles_large_mappings(spark, key):
    mapping = {n if key == "id" else f"é{n}": n % 7 or None for n in range(2000)}
    actual = (
        spark.range(2001).selectExpr("id", map_lookup(key, mapping, "INT")).collect()
    )
    assert dict(actual) == {n: n % 7 or None for n in range(2000)} | {2000: None}
