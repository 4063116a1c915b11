"""Near-duplicate detection with SimHash (Charikar, 2002): texts sharing most shingles get similar fingerprints."""

from __future__ import annotations

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from xxhash import xxh64_intdigest

from tallyhouse.functions.expressions import cols
from tallyhouse.operators.graph import connected_components
from tallyhouse.operators.joins import lookup_join, union_by_name
from tallyhouse.operators.picking import first_per_key
from tallyhouse.sources.scratch import stage

from .corpus import (
    ROW_KEY_EXPR,
    CLEAN_TEXT_EXPR,
    read_table,
    select_clean_text,
    bloom_anti_join,
    wrap_rows_in_struct,
)
from .hamming import FINGERPRINT_BITS, find_near_duplicate_edges
from .tasks import Columns, map_blocks
from .words import lengths_to_offsets, offsets_to_run_ids, concat_ranges, split_words

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SEED = 42
_SHINGLES_PER_BATCH = 1 << 16
_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)


def _count_set_bits(hashes: np.ndarray, doc_indices: np.ndarray) -> np.ndarray:
    """Count the hashes with each bit set, per document. Counting byte values first is eight times less work."""
    n_bins = 256 * (doc_indices[-1] + 1)
    histograms = (
        np.bincount(256 * doc_indices + byte, minlength=n_bins)
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    )
    return np.hstack(
        [histogram.reshape(-1, 256) @ _BYTE_TO_BITS for histogram in histograms]
    )


def _compute_fingerprints(values: pa.Array, shingle_words: int) -> Columns:
    words, offsets = split_words(pc.ascii_lower(values))
    n_words = np.diff(offsets)
    n_shingles = np.maximum(n_words - shingle_words + 1, 0)
    starts = concat_ranges(offsets[:-1], n_shingles)
    doc_indices = offsets_to_run_ids(lengths_to_offsets(n_shingles))
    bit_counts = np.zeros((len(values), FINGERPRINT_BITS))
    for i in range(0, len(starts), _SHINGLES_PER_BATCH):
        batch_starts, batch_doc_indices = (
            starts[i : i + _SHINGLES_PER_BATCH],
            doc_indices[i : i + _SHINGLES_PER_BATCH],
        )
        shingles = pc.binary_join_element_wise(
            *(words.take(batch_starts + shift) for shift in range(shingle_words)), b" "
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles.to_numpy(zero_copy_only=False), repeat(SEED)),
            "<u8",
        )
        bit_counts[batch_doc_indices[0] : batch_doc_indices[-1] + 1] += _count_set_bits(
            hashes, batch_doc_indices - batch_doc_indices[0]
        )
    fingerprints = (
        np.packbits(2 * bit_counts > n_shingles[:, None], axis=1, bitorder="little")
        .view("<u8")
        .ravel()
    )
    for short_index in np.flatnonzero((n_words > 0) & (n_shingles == 0)):
        fingerprints[short_index] = xxh64_intdigest(
            b" ".join(
                words[offsets[short_index] : offsets[short_index + 1]].to_pylist()
            ),
            SEED,
        )
    return {"fingerprint": fingerprints.view(np.int64)}


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Replace `text` with its `fingerprint` and connected `component`. Only distinct fingerprints are searched."""
    fingerprinted = stage(
        map_blocks(
            docs,
            "text",
            partial(_compute_fingerprints, shingle_words=shingle_words),
            "fingerprint BIGINT",
        )
    )
    components = connected_components(
        find_near_duplicate_edges(
            stage(fingerprinted.select("fingerprint").distinct()), max_distance
        )
    )
    joined = lookup_join(fingerprinted, components, {"fingerprint": "node"})
    return joined.select(
        *cols(*fingerprinted.columns, component="coalesce(component, fingerprint)")
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return `doc_id`, the 64-bit `fingerprint` and `component_id` (the group's smallest doc_id) for each row.

    Words are split on ASCII whitespace, with A-Z lowercased. A bit is set if it is set in over half of the XXH64
    hashes of the text's shingles, so a tie gives 0. Fingerprints within Hamming distance `max_distance` are grouped
    transitively. A text shorter than a shingle is treated as one shingle. Null and blank texts have fingerprint 0 and
    therefore share a group. Duplicate rows are preserved, and `component_id` is null only if all ids in the group are.
    Empty input returns no rows, long texts are never truncated, and extra columns are ignored regardless of name.
    """
    with_components = _assign_components(
        select_clean_text(docs), shingle_words, max_distance
    )
    component_ids = with_components.groupBy("component").agg(
        *cols(component_id="min(doc_id)")
    )
    return lookup_join(with_components, component_ids, "component").drop("component")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep only the row with the smallest doc_id in each `find_near_duplicate_groups` group, with all its columns.

    Null ids sort last, a hash of the text breaks ties between equal ids, and duplicate rows are reduced to one copy.
    Extra columns may have any name. Deduplication is computed on keys: only dropped or duplicated keys are joined back
    to the documents, and only duplicate rows are sorted.
    """
    with_components = _assign_components(
        docs.select(*cols("doc_id", key=ROW_KEY_EXPR, text=CLEAN_TEXT_EXPR)),
        shingle_words,
        max_distance,
    )
    groups = with_components.groupBy("component").agg(
        *cols(size="count(*)", first="min(struct(doc_id IS NULL, doc_id, key))")
    )
    near_duplicates = lookup_join(
        with_components, groups.filter("size > 1"), "component", "inner"
    )
    affected_keys = stage(
        near_duplicates.groupBy(*cols("key", stays="key = first.key"))
        .count()
        .filter("NOT stays OR count > 1")
    )
    keyed_rows = wrap_rows_in_struct(
        docs, key=ROW_KEY_EXPR, rest="string(struct(* EXCEPT (text)))"
    )
    duplicate_keys = affected_keys.filter("stays")
    deduplicated = bloom_anti_join(keyed_rows, affected_keys, ["key"])
    if not duplicate_keys.isEmpty():
        deduplicated = union_by_name(
            deduplicated,
            first_per_key(
                keyed_rows.join(duplicate_keys, "key", "left_semi"), ["key"], ["rest"]
            ),
        )
    return deduplicated.select("row.*")


def document_near_duplicates(
    spark: SparkSession,
    data_dir: str,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the SimHash fingerprint and near-duplicate group of every document."""
    groups = find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words, max_distance
    )
    return groups.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )
