from __future__ import annotations

from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from tallyhouse.llm.hamming import (
    allocate_thresholds,
    find_near_duplicate_edges,
    choose_num_parts,
    build_search_plan,
)
from tallyhouse.llm.simhash import (
    document_near_duplicates,
    drop_near_duplicates,
    find_near_duplicate_groups,
)

from .samples import EDGE_CASE_ROWS, collect_row_counts, generate_text


def fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    hashes = [
        xxh64_intdigest(b" ".join(words[i : i + 3]), 42)
        for i in range(max(len(words) - 2, bool(words)))
    ]
    bit_counts = (
        np.array(hashes, np.uint64)[:, None] >> np.arange(64, dtype=np.uint64) & 1
    ).sum(axis=0)
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def find_connected_components(nodes, edges) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return components


def find_all_near_pairs(fingerprints, distance=3):
    values = np.array(sorted(set(fingerprints)), np.uint64)
    return values[
        np.argwhere(np.bitwise_count(values[:, None] ^ values) <= distance)
    ].tolist()


def compute_expected_groups(rows):
    fingerprints = [fingerprint(text) for _, text in rows]
    components = find_connected_components(
        fingerprints, find_all_near_pairs(fingerprints)
    )
    min_doc_ids = {}
    for doc_id, value in sorted(
        (doc_id, value)
        for (doc_id, _), value in zip(rows, fingerprints)
        if doc_id is not None
    ):
        min_doc_ids.setdefault(components[value], doc_id)
    return [
        (doc_id, value, min_doc_ids.get(components[value]))
        for (doc_id, _), value in zip(rows, fingerprints)
    ]


@pytest.fixture(scope="module")
def crowded():
    """Return random fingerprints, a skewed subset sharing 16 of 64 bits, and neighbors at small Hamming distances."""
    rng = np.random.default_rng(0)
    values = rng.integers(1 << 64, size=1500, dtype=np.uint64)
    values[:1000] &= ~np.uint64(0x1111_1111_1111_1111)
    for n_flips in [*range(1, 7)] * 2:
        flip_masks = np.bitwise_or.reduce(
            np.uint64(1) << rng.integers(64, size=(200, n_flips), dtype=np.uint64),
            axis=1,
        )
        values = np.append(values, rng.choice(values, 200) ^ flip_masks)
    return np.unique(values)


def make_fingerprint_df(spark, values):
    return spark.createDataFrame(pa.table({"fingerprint": values.view(np.int64)}))


def test_sample_groups_match_brute_force(spark, sample_dir, sample):
    expected = compute_expected_groups(
        [(row["doc_id"], row["text"]) for row in sample("documents")]
    )
    assert collect_row_counts(document_near_duplicates(spark, sample_dir)) == Counter(
        (d, f"{f:016x}", c) for d, f, c in expected
    )


@pytest.mark.parametrize(
    ("distance", "parts", "rows_per_slice"),
    [(3, None, 1024), (3, 2, 4), (5, 4, 50), (0, 1, 9)],
)
def test_connected_components_match_brute_force_for_any_search_plan(
    spark, crowded, configure, distance, parts, rows_per_slice
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "700"})
    edge_rows = find_near_duplicate_edges(
        make_fingerprint_df(spark, crowded), distance, parts, rows_per_slice
    ).collect()
    edges = [(a % 2**64, b % 2**64) for a, b in edge_rows]
    assert find_connected_components(
        crowded.tolist(), edges
    ) == find_connected_components(
        crowded.tolist(), find_all_near_pairs(crowded, distance)
    )


def test_correlated_bits_share_a_part_that_skewed_fingerprints_skip(spark, crowded):
    plan = build_search_plan(make_fingerprint_df(spark, crowded), 3)
    skewed_part = list(map(sorted, plan.groups)).index(list(range(0, 64, 4)))
    thresholds = plan.thresholds(crowded)
    assert set(thresholds.sum(axis=1)) == {0}
    assert set(thresholds[crowded & 0x1111_1111_1111_1111 == 0, skewed_part]) == {-1}
    assert (thresholds == 0).all(axis=1).any()


def test_threshold_allocation_minimizes_cost_under_sum_constraint():
    costs = np.random.default_rng(1).random((50, 3, 5)).cumsum(axis=2)
    feasible = [
        allocation for allocation in product(range(5), repeat=3) if sum(allocation) == 4
    ]
    expected = [
        min(feasible, key=lambda allocation: cost[range(3), allocation].sum())
        for cost in costs
    ]
    assert list(map(tuple, allocate_thresholds(costs) + 1)) == expected


def test_num_parts_decreases_with_corpus_size():
    assert [choose_num_parts(n, 3) for n in (10**5, 10**8, 10**10)] == [4, 3, 2]


def test_dense_cluster_does_not_emit_all_pairs(spark):
    hamming_ball = np.array(
        [value for value in range(1 << 16) if value.bit_count() <= 3], np.uint64
    )
    assert (
        find_near_duplicate_edges(make_fingerprint_df(spark, hamming_ball), 3).count()
        < len(find_all_near_pairs(hamming_ball)) / 10
    )


def test_handles_edge_case_rows(table):
    rows = [
        *EDGE_CASE_ROWS,
        (7000, generate_text(100, 120_000) + " more"),
        (None, generate_text(102, 80)),
        (-5, "TWO words"),
    ]
    results = find_near_duplicate_groups(table(rows)).collect()
    assert Counter(
        (doc_id, value % 2**64, canonical_id) for doc_id, value, canonical_id in results
    ) == Counter(compute_expected_groups(rows))


def test_deduplication_keeps_one_row_per_group(table):
    long_text = generate_text(1, 3000)
    distinct_rows = [
        (3, generate_text(3, 80)),
        (3, generate_text(4, 80)),
        (None, generate_text(5, 80)),
    ]
    rows = [
        (2, long_text),
        (1, long_text + " end"),
        (1, long_text + " end"),
        (None, long_text),
        (8, None),
        (9, ""),
        *distinct_rows,
    ]
    deduplicated_df = drop_near_duplicates(table(rows))
    assert deduplicated_df.dtypes == table(rows).dtypes
    assert collect_row_counts(deduplicated_df, "doc_id", "text") == Counter(
        [(1, long_text + " end"), (8, None), *distinct_rows]
    )


def test_text_is_shuffled_only_for_repeated_rows(table):
    def get_physical_plan(rows) -> str:
        return (
            drop_near_duplicates(table(rows))
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )

    rows = [(doc_id, generate_text(doc_id % 40, 80)) for doc_id in range(50)]
    assert "Exchange hashpartitioning" not in get_physical_plan(rows)
    _, shuffle_input_plan = get_physical_plan([*rows, rows[0]]).split(
        "Exchange hashpartitioning"
    )
    assert "LeftSemi" in shuffle_input_plan and "LeftAnti" not in shuffle_input_plan


def test_handles_empty_input(table):
    assert (
        find_near_duplicate_groups(table([])).count()
        == drop_near_duplicates(table([])).count()
        == 0
    )
