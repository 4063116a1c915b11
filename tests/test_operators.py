"""Test operators against built-in window functions and brute force, lowering thresholds to hit the large-data path."""

from __future__ import annotations

import random
from collections import Counter
from datetime import date, timedelta
from itertools import combinations
from statistics import median

import pytest

from tallyhouse.operators.cooccurrence import count_repeated_pairs
from tallyhouse.operators.graph import connected_components
from tallyhouse.operators.joins import semi_join, lookup_join, anti_join
from tallyhouse.operators.nested import parse_json_object
from tallyhouse.operators.picking import first_per_key
from tallyhouse.operators.ranking import value_distribution, with_rank
from tallyhouse.operators.sequences import apply_skew_aware_window, chain_durations
from tallyhouse.operators.temporal import asof_join, effective_date_join
from tallyhouse.sources.constants import create_small_df

from .shop import tuples

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def table(spark):
    def create_df(schema: str, rows):
        column_names = [column.split()[0] for column in schema.split(", ")]
        return create_small_df(
            spark, (dict(zip(column_names, row)) for row in rows), schema
        )

    return create_df


def day(offset: int) -> date:
    return date(2026, 1, 1) + timedelta(offset)


def capture_executed_plan(df, capsys) -> str:
    df.collect()
    df.explain()
    return capsys.readouterr().out


def test_null_keys_match_only_in_null_safe_joins(table):
    df = table("k INT", [(1,), (2,), (None,)])
    lookup_df = table("k INT, name STRING", [(1, "one"), (None, "none")])
    assert tuples(lookup_join(df, lookup_df, "k")) == [
        (1, "one"),
        (2, None),
        (None, None),
    ]
    assert tuples(lookup_join(df, lookup_df, {"k - 1": "k"}, "inner")) == [(2, "one")]
    assert tuples(semi_join(df, lookup_df, "k")) == [(1,), (None,)]
    assert tuples(anti_join(df, lookup_df, "k")) == [(2,)]


def test_lookup_join_uses_skew_join_between_two_aggregations(spark, configure, capsys):
    configure(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    facts_df = spark.range(0, 90_000, 1, 8).selectExpr(
        "IF(id % 3 = 0, 0, id % 5000) AS k", "xxhash64(id) AS x"
    )
    counts_df = spark.range(10_000).selectExpr("id % 5000 AS k").groupBy("k").count()
    assert "skew=true" in capture_executed_plan(
        lookup_join(facts_df, counts_df, "k").groupBy("k").max("x", "count"), capsys
    )


def test_first_per_key_partially_deduplicates_before_shuffle(spark, capsys):
    versions_df = spark.range(0, 100, 1, 4).selectExpr(
        "id % 2 AS k", "nullif(id, 99) AS version"
    )
    latest_df = first_per_key(versions_df, ["k"], ["version DESC"])
    assert tuples(latest_df) == [(0, 98), (1, 97)]
    assert "Partial" in capture_executed_plan(latest_df, capsys)


@pytest.mark.parametrize("largest_whole_key", [0, 40, 1000])
def test_skew_aware_window_matches_builtin_window(table, largest_whole_key):
    rng = random.Random(1)
    keys = ["hot"] * 4 + [None] * 3 + list("abc")
    values = [None] * 8 + [-2, 5]
    df = table(
        "k STRING, t INT, v INT",
        [(rng.choice(keys), t, rng.choice(values)) for t in range(200)],
    )
    outputs = {
        "running": {"so_far": "v"},
        "totals": {"overall": "v"},
        "previous": {"before": "t"},
        "following": {"after": "t"},
        "last_seen": {"seen": "v"},
    }
    window = "OVER (PARTITION BY k ORDER BY t"
    expected_df = df.selectExpr(
        "*",
        f"coalesce(sum(v) {window}), 0) AS so_far",
        "sum(v) OVER (PARTITION BY k) AS overall",
        f"lag(t) {window}) AS before",
        f"lead(t) {window}) AS after",
        f"lag(v) IGNORE NULLS {window}) AS seen",
    )
    actual_df = apply_skew_aware_window(
        df, ["k"], ["t"], "t DIV 7", **outputs, largest_whole_key=largest_whole_key
    )
    assert tuples(actual_df) == tuples(expected_df)


def test_ranks_are_exact_across_range_partitions(table, configure):
    configure(NO_COALESCE_CONF)
    rng = random.Random(2)
    data = [
        (n, rng.choice(["hot", "hot", None, "cold"]), rng.choice([7, 7, None, n]))
        for n in range(300)
    ]
    data = table("id INT, k STRING, v INT", data)
    for keys, partition_expr in ([], "id < 0"), (["k"], "k"):
        rank_expr = f"row_number() OVER (PARTITION BY {partition_expr} ORDER BY v DESC NULLS LAST, id) AS rank"
        expected_df = data.selectExpr(
            "*", rank_expr, f"count(*) OVER (PARTITION BY {partition_expr}) AS size"
        )
        assert tuples(with_rank(data, ["v DESC", "id"], keys)) == tuples(expected_df)


def test_value_distribution_gives_ties_the_same_percent_rank(table, configure):
    configure(NO_COALESCE_CONF)
    groups = {
        "lone": [4],
        "even": [1, 2, 8, 9],
        "ties": [3, 3, 3, 3, 5, 6, 7],
        "split": [1, 1, 2, 2],
    }
    df = table(
        "k STRING, v INT",
        [(key, value) for key, values in groups.items() for value in values],
    )
    expected = [
        (
            key,
            value,
            len(values),
            values.index(value) / max(len(values) - 1, 1),
            median(values),
        )
        for key, values in groups.items()
        for value in set(values)
    ]
    assert tuples(value_distribution(df, ["k"], "v")) == sorted(expected)


def test_chain_durations_matches_iterative_calculation(table):
    rng = random.Random(3)
    purchases = [
        (1, day(n), rng.randint(0, 25)) for n in sorted(rng.sample(range(400), 30))
    ]
    expected_ends = []
    for _, start, days in purchases:
        expected_ends.append(max([start, *expected_ends[-1:]]) + timedelta(days))
    chained_df = chain_durations(
        table("k INT, start DATE, days BIGINT", purchases),
        ["k"],
        "start",
        "days",
        "ends",
    )
    assert [row[-1] for row in tuples(chained_df)] == expected_ends


def test_temporal_joins_return_one_row_per_fact(table):
    facts_df = table(
        "k STRING, asked DATE",
        [*(("a", day(n)) for n in (0, 1, 5, 5, 6, 7)), ("a", None), (None, day(5))],
    )
    periods_df = table(
        "k STRING, valid_from DATE, valid_to DATE, name STRING",
        [
            ("a", day(1), None, "open"),
            ("a", day(5), day(6), "first"),
            ("a", day(5), day(6), "second"),
        ],
    )
    asof_matches = [
        row[-1]
        for row in tuples(asof_join(facts_df, periods_df, "k", "asked", ["name DESC"]))
    ]
    effective_matches = [
        row[-1]
        for row in tuples(
            effective_date_join(facts_df, periods_df, "k", "asked", ["name DESC"])
        )
    ]
    assert asof_matches == [
        None,
        "open",
        "second",
        "second",
        "second",
        "second",
        None,
        None,
    ]
    assert effective_matches == [
        None,
        "open",
        "second",
        "second",
        "second",
        "open",
        None,
        None,
    ]


def test_connected_components_on_path_star_and_cycle_graphs(table):
    path_nodes = random.Random(4).sample(range(100), 100)
    expected = [set(path_nodes), set(range(200, 260)), {300, 301, 302}]
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((230, n) for n in range(200, 260)),
        (300, 301),
        (301, 302),
        (302, 300),
        (300, 301),
    ]
    labels = dict(tuples(connected_components(table("a BIGINT, b BIGINT", edges))))
    components = [
        {node for node in labels if labels[node] == label}
        for label in set(labels.values())
    ]
    assert sorted(components, key=min) == expected


@pytest.mark.parametrize("block_size", [1, 4, 64])
def test_count_repeated_pairs_matches_brute_force(table, block_size):
    rng = random.Random(5)
    itemsets = [
        sorted(rng.sample(range(40), size))
        for size in [1, 2, 2, 3, 4] * 12 + [5, 9, 9, 15, 30]
    ]
    itemsets += [itemsets[-2], list(range(35, 75))]
    pair_counts = Counter(pair for items in itemsets for pair in combinations(items, 2))
    actual_df = count_repeated_pairs(
        table("set_id INT, items ARRAY<INT>", enumerate(itemsets)), block_size
    )
    assert tuples(actual_df) == sorted(
        (*pair, count) for pair, count in pair_counts.items() if count >= 2
    )


def test_parse_json_object_accepts_only_a_single_well_formed_object(table):
    # These payloads are synthetic, and most are intentionally malformed.
    valid_cases = {
        ' {"a": 1, "b": {"c": "x"}}\n': ("1", "x"),
        '{"b": [1], "a": "2"}': ("2", None),
        "{}": (None, None),
    }
    invalid_bodies = [
        '{"a": 1',
        '{"a": 1} x',
        '{"a": 1}{"a": 2}',
        '{"a": 1},{}',
        '{"a": 1}]',
        "{'a': 1}",
        '[{"a": 1}]',
        "",
        "7",
    ]
    parsed_df = parse_json_object(
        table(
            "body STRING", [(body,) for body in [*valid_cases, *invalid_bodies, None]]
        ),
        "body",
        "a STRING, b STRUCT<c: STRING>",
    )
    assert {
        row[0]: row[1:]
        for row in tuples(
            parsed_df.filter("doc IS NOT NULL"), "body", "doc.a", "doc.b.c"
        )
    } == valid_cases
