"""Hamming distance search over 64-bit fingerprints, using the generalised pigeonhole principle (Qin et al., 2018).

The bits are split into m parts, each with a threshold of at least -1, such that the thresholds sum to
distance - m + 1. Two fingerprints within the distance are then within the threshold in at least one part. Any such
allocation finds every neighbour, so each fingerprint uses the one that minimises its estimated candidate count: a
part where it falls in a hot bucket gets -1 and is skipped, and another is searched with a larger radius instead.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.functions.expressions import cols
from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.scratch import stage

from .tasks import Columns, map_partitions, slice_by_budget, sum_count_vectors
from .words import concat_ranges

FINGERPRINT_BITS = 64
# Shuffling one probe costs about as much as verifying this many candidates.
PROBE_COST = 50
ROWS_PER_SLICE = 1024
_HISTOGRAM_BITS = 16
_BATCH_SIZE = 1 << 20


def _get_fingerprints(batch: pa.RecordBatch) -> np.ndarray:
    return batch["fingerprint"].to_numpy().view(np.uint64)


def _bits(fingerprints: np.ndarray) -> np.ndarray:
    return np.unpackbits(
        fingerprints.astype("<u8").view(np.uint8).reshape(-1, 8),
        axis=1,
        bitorder="little",
    )


def _hamming_ball_size(width: int, radius: int) -> int:
    return sum(comb(width, n_flips) for n_flips in range(radius + 1))


def choose_num_parts(n_fingerprints: int, distance: int) -> int:
    """Return the number of parts with the lowest cost, assuming uniformly distributed fingerprints.

    Larger inputs get fewer, wider parts so that buckets stay nearly empty.
    """

    def estimate_cost(n_parts: int) -> float:
        width = FINGERPRINT_BITS // n_parts
        n_probes = sum(
            _hamming_ball_size(width, (distance + 1 + part) // n_parts - 1)
            for part in range(n_parts)
        )
        return (n_parts + n_probes) * PROBE_COST + n_probes * n_fingerprints / 2**width

    return min(range(1, distance + 2), key=estimate_cost)


def group_bits(
    cooccurrences: np.ndarray, n_fingerprints: int, n_parts: int
) -> list[list[int]]:
    """Split the bits into parts of near-equal width, greedily adding the bit most correlated with each part."""
    joint_prob = cooccurrences / max(n_fingerprints, 1)
    bit_prob = joint_prob.diagonal()
    stddev = np.sqrt(bit_prob * (1 - bit_prob)) + 1e-9
    correlation = np.abs(joint_prob - np.outer(bit_prob, bit_prob)) / np.outer(
        stddev, stddev
    )
    unassigned = list(range(FINGERPRINT_BITS))
    groups = []
    for part in range(n_parts):
        group: list[int] = []
        while len(group) < (FINGERPRINT_BITS + part) // n_parts:
            group.append(
                unassigned.pop(
                    int(
                        correlation[np.ix_(unassigned, group or unassigned)]
                        .sum(axis=1)
                        .argmax()
                    )
                )
            )
        groups.append(group)
    return groups


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Return the minimum-cost thresholds for each fingerprint, given `costs[fingerprint, part, threshold + 1]`.

    Uses dynamic programming over the parts. The state is how much of the distance + 1 budget is already allocated.
    """
    n_fingerprints, n_parts, n_states = costs.shape
    min_costs, choices = costs[:, 0], []
    for part in range(1, n_parts):
        option_costs = np.full((n_fingerprints, n_states, n_states), np.inf)
        for allocated in range(n_states):
            option_costs[:, allocated:, allocated] = (
                min_costs[:, : n_states - allocated] + costs[:, part, allocated, None]
            )
        choices.append(option_costs.argmin(axis=2))
        min_costs = option_costs.min(axis=2)
    allocations = np.zeros((n_fingerprints, n_parts), int)
    remaining = np.full(n_fingerprints, n_states - 1)
    for part in range(n_parts - 1, 0, -1):
        allocations[:, part] = choices[part - 1][np.arange(n_fingerprints), remaining]
        remaining -= allocations[:, part]
    allocations[:, 0] = remaining
    return allocations - 1


def _split_into_sections(groups: Sequence[list[int]]) -> list[tuple[int, np.ndarray]]:
    """Split each part into sections narrow enough for a histogram, returning (part, bit positions) pairs."""
    sections_by_part = (
        np.array_split(group, -(-len(group) // _HISTOGRAM_BITS)) for group in groups
    )
    return [
        (part, section)
        for part, sections in enumerate(sections_by_part)
        for section in sections
    ]


def _extract_section_values(
    fingerprints: np.ndarray, groups: Sequence[list[int]]
) -> list[np.ndarray]:
    bits = _bits(fingerprints)
    return [
        bits[:, section] @ (1 << np.arange(len(section)))
        for _, section in _split_into_sections(groups)
    ]


@dataclass(frozen=True)
class SearchPlan:
    """The bit positions of each part, and the histograms used to estimate candidate counts.

    `nearby[section, d, value]` is the fraction of fingerprints at Hamming distance d from `value` in that section.
    """

    distance: int
    n_fingerprints: int
    groups: list[list[int]]
    nearby: np.ndarray

    def thresholds(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return each fingerprint's threshold per part. Candidate estimates assume a part's sections are independent."""
        radii = range(self.distance + 1)
        selectivity = np.zeros((len(self.groups), len(radii), len(fingerprints)))
        selectivity[:, 0] = 1
        sections = zip(
            _split_into_sections(self.groups),
            self.nearby,
            _extract_section_values(fingerprints, self.groups),
        )
        for (part, _), histogram, values in sections:
            selectivity[part] = [
                sum(
                    selectivity[part, d - k] * histogram[k, values]
                    for k in range(d + 1)
                )
                for d in radii
            ]
        probe_counts = np.array(
            [
                [_hamming_ball_size(len(group), radius) for radius in radii]
                for group in self.groups
            ]
        )
        costs = (
            self.n_fingerprints * selectivity.cumsum(axis=1).transpose(2, 0, 1)
            + PROBE_COST * probe_counts
        )
        return allocate_thresholds(np.pad(costs, ((0, 0), (0, 0), (1, 0))))


def build_search_plan(
    fingerprints: DataFrame, distance: int, n_parts: int | None = None
) -> SearchPlan:
    """Build a plan from statistics over all distinct fingerprints. The collected data is a fixed few megabytes."""

    def count_bit_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            bits = _bits(_get_fingerprints(batch)).astype(np.float64)
            yield np.append(bits.T @ bits, len(bits)).astype(np.int64)

    *cooccurrences, n = sum_count_vectors(
        fingerprints, count_bit_pairs, FINGERPRINT_BITS * FINGERPRINT_BITS + 1
    ).tolist()
    groups = group_bits(
        np.reshape(cooccurrences, (FINGERPRINT_BITS, FINGERPRINT_BITS)),
        n,
        n_parts or choose_num_parts(n, distance),
    )
    values = np.arange(1 << _HISTOGRAM_BITS)
    n_sections = len(_split_into_sections(groups))

    def count_values(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            section_values = _extract_section_values(_get_fingerprints(batch), groups)
            yield np.concatenate(
                [
                    np.bincount(section, minlength=len(values))
                    for section in section_values
                ]
            )

    histograms = np.zeros((n_sections, distance + 1, len(values)), np.float32)
    histograms[:, 0] = sum_count_vectors(
        fingerprints, count_values, histograms[:, 0].size
    ).reshape(n_sections, -1) / max(n, 1)
    for bit in range(_HISTOGRAM_BITS):
        histograms[:, 1:] += histograms[:, :-1].take(values ^ 1 << bit, axis=2)
    return SearchPlan(distance, n, groups, histograms)


def _entries(batches: Iterator[pa.RecordBatch], plan: SearchPlan) -> Iterator[Columns]:
    """Yield an index entry per fingerprint and part, plus a probe for every value within that part's threshold."""

    def build_entries(
        part: int, values: np.ndarray, fingerprints: np.ndarray, is_probe: bool
    ) -> Columns:
        constant_columns = {
            "part": np.full(len(values), part, np.int8),
            "is_probe": np.full(len(values), is_probe),
        }
        return {
            "value": values.view(np.int64),
            "fingerprint": fingerprints.view(np.int64),
            **constant_columns,
        }

    for batch in batches:
        fingerprints = _get_fingerprints(batch)
        thresholds = plan.thresholds(fingerprints)
        for part, group in enumerate(plan.groups):
            masks = [1 << bit for bit in group]
            yield build_entries(part, fingerprints & sum(masks), fingerprints, False)
            for n_flips in range(thresholds[:, part].max(initial=-1) + 1):
                flip_masks = np.array(
                    [sum(subset) for subset in combinations(masks, n_flips)], np.uint64
                )
                queries = fingerprints[thresholds[:, part] >= n_flips]
                for chunk in np.array_split(
                    queries, -(-len(queries) * len(flip_masks) // _BATCH_SIZE)
                ):
                    yield build_entries(
                        part,
                        (chunk[:, None] & sum(masks) ^ flip_masks).ravel(),
                        chunk.repeat(len(flip_masks)),
                        True,
                    )


def _assign_grid_cells(entries: DataFrame, rows_per_slice: int) -> DataFrame:
    """Assign each entry a `cell` key, salting skewed buckets into a grid.

    Entries are replicated so that each probe shares exactly one cell with each index entry in its bucket.
    """
    slice_counts = entries.groupBy("part", "value").agg(
        *cols(
            probe_slices=f"int(ceil(count_if(is_probe) / {rows_per_slice}))",
            stored_slices=f"int(ceil(count_if(NOT is_probe) / {rows_per_slice}))",
        )
    )
    joined = lookup_join(
        entries,
        stage(slice_counts.filter("probe_slices > 1 OR stored_slices > 1")),
        ["part", "value"],
    )
    salt = "pmod(hash(fingerprint), coalesce(IF(is_probe, probe_slices, stored_slices), 1))"
    n_replicas = "coalesce(IF(is_probe, stored_slices, probe_slices), 1)"
    replicated = joined.filter(f"{n_replicas} > 0").selectExpr(
        "*", f"explode(sequence(0, {n_replicas} - 1)) AS other"
    )
    cell = f"xxhash64(part, value, IF(is_probe, {salt}, other), IF(is_probe, other, {salt}))"
    return replicated.select(*cols("fingerprint", "is_probe", cell=cell))


def _build_spanning_forest(src: np.ndarray, dst: np.ndarray) -> Columns:
    """Reduce the edges to at most one per fingerprint while preserving the connected components."""
    nodes, edges = np.unique(np.stack([src, dst]), return_inverse=True)
    root = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(root, edges.max(axis=0), edges.min(axis=0))
        while (root[root] != root).any():
            root = root[root]
        edges = root[edges]
    has_parent = root != np.arange(len(nodes))
    return {
        "a": nodes[has_parent].view(np.int64),
        "b": nodes[root[has_parent]].view(np.int64),
    }


def _rebatch_by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        cells = rows["cell"].to_numpy()
        last_cell_start = int(np.searchsorted(cells, cells[-1]))
        yield rows[:last_cell_start]
        pending = [rows[last_cell_start:]]
    yield from pending


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], distance: int
) -> Iterator[Columns]:
    for batch in _rebatch_by_cell(batches):
        cells, is_probe = batch["cell"].to_numpy(), batch["is_probe"].to_numpy(
            zero_copy_only=False
        )
        probes = _get_fingerprints(batch)[is_probe]
        indexed = _get_fingerprints(batch)[~is_probe]
        starts, ends = (
            np.searchsorted(cells[~is_probe], cells[is_probe], side)
            for side in ("left", "right")
        )
        counts = ends - starts
        for chunk in slice_by_budget(counts, _BATCH_SIZE):
            src = probes[chunk].repeat(counts[chunk])
            dst = indexed[concat_ranges(starts[chunk], counts[chunk])]
            # Each edge is found from both endpoints, so keep only one direction.
            is_edge = (np.bitwise_count(src ^ dst) <= distance) & (src > dst)
            if is_edge.any():
                yield _build_spanning_forest(src[is_edge], dst[is_edge])


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    distance: int,
    n_parts: int | None = None,
    rows_per_slice: int = ROWS_PER_SLICE,
) -> DataFrame:
    """Return edges (`a`, `b`) that connect distinct `fingerprint` values into near-duplicate clusters.

    The connected components match those of all pairs within the Hamming distance. Every candidate is verified, but
    tasks emit spanning trees instead of every pair in a dense cluster.
    """
    plan = build_search_plan(fingerprints, distance, n_parts)
    schema = "part TINYINT, value BIGINT, fingerprint BIGINT, is_probe BOOLEAN"
    entries = _assign_grid_cells(
        map_partitions(fingerprints, partial(_entries, plan=plan), schema),
        rows_per_slice,
    )
    sorted_entries = entries.repartition("cell").sortWithinPartitions("cell")
    return map_partitions(
        sorted_entries,
        partial(_verify_candidates, distance=distance),
        "a BIGINT, b BIGINT",
    )
