"""Test pattern, prefix and interval joins and capacity-constrained assignment against brute-force implementations."""

from __future__ import annotations

import random
import re
from collections import Counter
from datetime import UTC, date, datetime, timedelta
from itertools import product

import pytest

from tallyhouse.jobs import discover_jobs
from tallyhouse.operators.capacity import assign_under_capacity
from tallyhouse.operators.intervals import interval_join
from tallyhouse.operators.matching import (
    MAX_INLINE_RULES,
    find_pattern_candidates,
    pattern_join,
    find_pattern_matches,
    prefix_join,
)
from tallyhouse.sources.constants import create_small_df

from .compare import assert_same_rows, run_reference_sql
from .messy import MessyFeeds
from .shop import listed, tuples


@pytest.fixture
def table(spark, configure):
    """Return a factory for small DataFrames, with auto-broadcast disabled so that a join without a key would fail."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})

    def create_df(schema: str, rows):
        column_names = [column.split()[0] for column in schema.split(", ")]
        return create_small_df(
            spark, (dict(zip(column_names, row)) for row in rows), schema
        )

    return create_df


def words(seed: int, alphabet: str, count: int, max_length: int) -> list[str | None]:
    rng = random.Random(seed)
    return [
        None,
        *(
            "".join(rng.choices(alphabet, k=rng.randint(0, max_length)))
            for _ in range(count)
        ),
    ]


def is_like(text: str, pattern: str) -> bool:
    wildcards = {"%": ".*", "_": "."}
    return bool(
        re.fullmatch(
            "".join(wildcards.get(char) or re.escape(char) for char in pattern),
            text,
            re.DOTALL,
        )
    )


@pytest.mark.parametrize("substrings", [False, True])
def test_pattern_matching_agrees_with_brute_force(table, substrings):
    texts = words(1, "aaabbé🙂\\%_\n\x02\x03", 400, 8)
    patterns = words(2, "aaabbé🙂\\%%%%__\x02\x03", 300, 7)
    is_match = str.__contains__ if substrings else is_like
    pairs = product(enumerate(texts[1:], 1), enumerate(patterns[1:], 1))
    expected = [
        (row, rule) for (row, text), (rule, pattern) in pairs if is_match(text, pattern)
    ]
    texts_df = table("row INT, text STRING", enumerate(texts))
    rules_df = table("rule INT, pattern STRING", enumerate(patterns))
    assert (
        tuples(
            find_pattern_matches(texts_df, rules_df, "text", substrings), "row", "rule"
        )
        == expected
    )
    first_matches = dict(reversed(expected))
    joined_df = pattern_join(texts_df, rules_df, "text", ["rule"], substrings)
    assert tuples(joined_df, "row", "rule") == [
        (row, first_matches.get(row)) for row in range(len(texts))
    ]


def test_pattern_join_matches_any_array_element(table):
    tags_df = table(
        "row INT, tags ARRAY<STRING>",
        enumerate([["web", "vip-1"], ["web", None], [], None, ["Web"]]),
    )
    rules_df = table("rule INT, pattern STRING", enumerate(["vip-_", "web%"]))
    joined_df = pattern_join(tags_df, rules_df, "tags", ["rule"])
    assert tuples(joined_df, "row", "rule") == [
        (0, 0),
        (1, 1),
        (2, None),
        (3, None),
        (4, None),
    ]


@pytest.mark.parametrize("patterns", [[], ["%abab%", "bbb%"], ["%abab%", "%bb_"]])
def test_pattern_join_with_subset_of_ngram_sizes(table, patterns):
    texts = words(6, "ab", 60, 7)[1:]
    texts_df = table("row INT, text STRING", enumerate(texts))
    rules_df = table("rule INT, pattern STRING", enumerate(patterns))
    first_matches = [
        next(
            (rule for rule, pattern in enumerate(patterns) if is_like(text, pattern)),
            None,
        )
        for text in texts
    ]
    assert tuples(
        pattern_join(texts_df, rules_df, "text", ["rule"]), "row", "rule"
    ) == list(enumerate(first_matches))


def test_prunes_candidates_among_many_similar_patterns(spark):
    texts_df = spark.range(5000).selectExpr(
        "concat('campaign-', id, '-spring') AS text"
    )
    rules_df = spark.range(1000, 3000).selectExpr(
        "concat(IF(id % 2 = 0, 'campaign-', '%-'), id, '-%') AS pattern"
    )
    assert find_pattern_matches(texts_df, rules_df, "text").count() == 2000
    assert find_pattern_candidates(texts_df, rules_df, "text").count() < 2 * 2000


@pytest.mark.parametrize("broadcast_bytes", ["-1", "10m"])
def test_long_text_is_not_duplicated_per_ngram(spark, configure, broadcast_bytes):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes})
    texts_df = spark.range(3).selectExpr(
        "id AS row",
        "concat(repeat('sale ', 40000), IF(id = 0, 'over', 'vip-1')) AS text",
    )
    rules_df = spark.range(3).selectExpr(
        "id AS rule", "array('vip%', '%vip-_', '%sale%')[int(id)] AS pattern"
    )
    assert tuples(find_pattern_matches(texts_df, rules_df, "text"), "row", "rule") == [
        (0, 2),
        (1, 1),
        (1, 2),
        (2, 1),
        (2, 2),
    ]


def test_longest_prefix_join_matches_brute_force(table):
    long_prefix = "1" * 20
    codes = [*words(3, "12é", 300, 6), long_prefix + "23", long_prefix + "3"]
    prefixes = [*words(4, "12é", 60, 4), long_prefix + "2", long_prefix + "24"]

    def find_longest_match(code: str | None) -> int | None:
        matching_rules = (
            rule
            for rule, prefix in enumerate(prefixes)
            if None not in (code, prefix) and code.startswith(prefix)
        )
        return max(matching_rules, key=lambda rule: len(prefixes[rule]), default=None)

    codes_df = table("row INT, code STRING", enumerate(codes))
    rules_df = table("rule INT, prefix STRING", enumerate(prefixes))
    assert tuples(
        prefix_join(codes_df, rules_df, "code", ["rule"]), "row", "rule"
    ) == list(enumerate(map(find_longest_match, codes)))


@pytest.mark.parametrize("on", [(), ("shop",)])
@pytest.mark.parametrize(
    ("kind", "zero", "unit", "extremes"),
    [
        ("DATE", date(1970, 1, 1), timedelta(1), [date.min, date.max]),
        (
            "TIMESTAMP",
            datetime(1970, 1, 1, tzinfo=UTC),
            timedelta.resolution,
            [datetime(9999, 1, 1, tzinfo=UTC)],
        ),
    ],
)
def test_interval_join_matches_brute_force(table, on, kind, zero, unit, extremes):
    rng = random.Random(5)
    boundary_offsets = (
        sign * 16**power + delta
        for sign, power, delta in product((-1, 1), (2, 3, 4), (-1, 0, 1))
    )
    offsets = [*range(-18, 19), *boundary_offsets]
    times = (
        [None] * 8
        + [
            zero + offset * unit
            for offset in offsets + rng.sample(range(-5000, 5000), 40)
        ]
        + extremes
    )
    points = [
        (row, rng.choice(["a", "b", None]), time) for row, time in enumerate(times * 2)
    ]
    intervals = [
        (rule, rng.choice(["a", "b", None]), *rng.choices(times, k=2))
        for rule in range(150)
    ]
    intervals += [
        (150, "a", None, None),
        (151, "a", zero, zero),
        (152, "a", zero, zero),
    ]

    def find_covering_rules(shop, time) -> list[int | None]:
        candidates = (
            row for row in intervals if time and (not on or shop and row[1] == shop)
        )
        return [
            rule
            for rule, _, start, end in candidates
            if (start or time) <= time <= (end or time)
        ] or [None]

    rules_df = table(
        f"rule INT, shop STRING, valid_from {kind}, valid_to {kind}", intervals
    )
    rules_df = rules_df.select("rule", *on, "valid_from", "valid_to")
    joined_df = interval_join(
        table(f"row INT, shop STRING, time {kind}", points), rules_df, "time", on
    )
    assert tuples(joined_df, "row", "rule") == [
        (row, rule) for row, *point in points for rule in find_covering_rules(*point)
    ]


@pytest.mark.parametrize("block_rows", [7, 1000])
def test_assign_under_capacity_matches_sequential_greedy_assignment(table, block_rows):
    rng = random.Random(block_rows)
    capacities = {"a": 40, "b": 1, "c": 0, "d": 63, "e": -3, "f": 50, "g": 1000}
    queue = [
        (position, rng.sample([*"abcdefgh", None], rng.randint(0, 4)) or None)
        for position in range(500)
    ]
    assigned_counts, expected = Counter(), []
    for position, preferences in queue:
        option = next(
            (
                choice
                for choice in preferences or []
                if choice
                and assigned_counts[choice] < capacities.get(choice, len(queue))
            ),
            None,
        )
        assigned_counts[option] += 1
        expected.append((position, option, option and assigned_counts[option]))
    queue_df = table("turn INT, wishes ARRAY<STRING>", rng.sample(queue, len(queue)))
    assigned_df = assign_under_capacity(
        queue_df, "wishes", ["turn"], capacities, block_rows
    )
    assert tuples(assigned_df, "turn", "option", "place") == expected
    assert [assigned_counts[option] for option in "abdf"] == [40, 1, 63, 50]


@pytest.mark.parametrize("job", ["order_discount_classes", "order_channel_assignment"])
def test_rule_lists_above_inline_limit_match_reference_sql(shop, job):
    MessyFeeds(seed=3).fill(shop)
    unused_patterns = [f"unused {number}" for number in range(MAX_INLINE_RULES)]
    shop.deliver(
        "config_rows",
        *listed("discount_type", dict.fromkeys([*unused_patterns, "%e%"], "other")),
    )
    shop.deliver(
        "config_rows",
        *(
            {"order_source": {"source_code": tag, "mapping_tag": tag}}
            for tag in [*unused_patterns, "i"]
        ),
    )
    assert_same_rows(
        shop.run(discover_jobs()[job]), run_reference_sql(job, shop.data_dir)
    )
