"""Latent semantic analysis of passages, using a randomised SVD of their TF-IDF matrix.

The matrix A has one row per passage and one column per hashed term, and is never materialised. Each task computes
A'(A S) over its own rows, where S is a random sparse sign matrix. The sum of these sketches has a fixed size, and its
Nyström approximation gives the right singular vectors in a single pass (Tropp, Yurtsever, Udell and Cevher, 2017).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from .tasks import Columns, iter_blocks, map_partitions, sum_count_vectors
from .words import (
    to_binary_array,
    hash_words,
    lengths_to_offsets,
    concat_ranges,
    get_raw_bytes,
    split_words,
)

NUM_TERMS = 1 << 15
PASSAGE_WORDS = 32
OVERSAMPLING = 8
# A task's sketch is about 18 MB regardless of input size, so give each task enough passages to amortise that cost.
PASSAGES_PER_SKETCH = 2_000_000
# Hashing and sketching use roughly 30 times the block size in memory.
BLOCK_BYTES = 1 << 20
_NUM_BANDS = 256
_ASCII_SEPARATOR_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
)


def compute_word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a nonzero hash for every word, and the offsets that delimit each text.

    Words are lowercased runs of letters and digits. In scripts written without spaces, each character is a word.
    """
    normalised = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7f\pL\pN\pM]", " "
    )
    data, offsets = get_raw_bytes(
        pc.replace_substring_regex(
            normalised, r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}]", r" \0 "
        )
    )
    space_delimited = np.frombuffer(
        data.tobytes().translate(_ASCII_SEPARATOR_TABLE), np.uint8
    )
    words, offsets = split_words(
        to_binary_array(space_delimited, offsets).view(pa.string())
    )
    return np.maximum(hash_words(words), 1), offsets


def unpack_word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes and offsets from a binary column holding one text's `compute_word_hashes` output per row."""
    data, offsets = get_raw_bytes(column)
    return data.view(np.uint32), offsets // 4


def to_padded_rows(
    values: np.ndarray, offsets: np.ndarray, width: int, least: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Split each text into zero-padded rows of `width` values, returning the rows and each text's row offset.

    `least` is the minimum number of rows per text.
    """
    lengths = np.diff(offsets)
    row_offsets = lengths_to_offsets(np.maximum(-(-lengths // width), least))
    rows = np.zeros(row_offsets[-1] * width, values.dtype)
    rows[concat_ranges(row_offsets[:-1] * width, lengths)] = values
    return rows.reshape(-1, width), row_offsets


def hashes_to_term_ids(hashes: np.ndarray) -> np.ndarray:
    """Map word hashes to TF-IDF column indices. Column 0 is reserved for padding and has zero weight."""
    return ((hashes % (NUM_TERMS - 1) + 1) * (hashes > 0)).astype(np.uint16)


def sum_selected_rows(table: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Sum the `table` rows selected by each row of `indices`, in chunks that fit in the CPU cache."""
    sums = np.empty((len(indices), table.shape[1]), table.dtype)
    chunk_size = max(512 // indices.shape[1], 1)
    for start in range(0, len(indices), chunk_size):
        table.take(indices[start : start + chunk_size].T, axis=0).sum(
            axis=0, out=sums[start : start + chunk_size]
        )
    return sums


def _passages(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for block in iter_blocks(batches, "words", BLOCK_BYTES):
        hashes, offsets = unpack_word_hashes(block["words"])
        yield to_padded_rows(hashes_to_term_ids(hashes), offsets, PASSAGE_WORDS)[0]


def _count_prior_occurrences(passages: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each passage's sorted terms and, for each position, the number of earlier occurrences of that term."""
    sorted_terms = np.sort(passages.astype(np.int32), axis=1)
    positions = np.arange(passages.shape[1], dtype=np.int16)
    return sorted_terms, positions - np.maximum.accumulate(
        positions * (np.diff(sorted_terms, axis=1, prepend=0) != 0), axis=1
    )


def compute_idf(words_df: DataFrame) -> tuple[np.ndarray, int]:
    """Return the smoothed IDF of each term over all passages in the `words` column, and the passage count."""

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[np.ndarray]:
        for sorted_terms, prior_counts in map(
            _count_prior_occurrences, _passages(batches)
        ):
            yield np.append(
                np.bincount(sorted_terms[prior_counts == 0], minlength=NUM_TERMS),
                len(sorted_terms),
            )

    counts = sum_count_vectors(
        words_df.select("words"), count_doc_frequencies, NUM_TERMS + 1
    )
    idf = np.log((counts[-1] + NUM_TERMS / PASSAGE_WORDS) / (counts[:-1] + 1)).astype(
        np.float32
    )
    idf[0] = 0
    return idf, int(counts[-1])


class Sketch:
    """Accumulator for A'(A S), with each passage's TF-IDF vector L2-normalised."""

    def __init__(self, idf: np.ndarray, width: int):
        rng = np.random.default_rng(0)
        self._idf = idf
        self._columns = rng.integers(width, size=NUM_TERMS)
        self._signs = rng.choice([-1, 1], NUM_TERMS)
        self.matrix = np.zeros((NUM_TERMS, width), np.float32)

    def add(self, passages: np.ndarray, weight: float = 1.0) -> None:
        (n_passages, passage_length), width = passages.shape, self.matrix.shape[1]
        sorted_terms, prior_counts = _count_prior_occurrences(passages)
        squared_norms = (
            (self._idf**2).take(sorted_terms) * (2 * prior_counts + 1)
        ).sum(axis=1)
        flat_indices = np.arange(1, n_passages + 1)[
            :, None
        ] * width + self._columns.take(passages)
        signed_idf = (self._idf * self._signs).take(passages)
        table = (
            np.bincount(
                flat_indices.ravel(), signed_idf.ravel(), (n_passages + 1) * width
            )
            .astype(np.float32)
            .reshape(-1, width)
        )
        table[1:] *= weight / squared_norms[:, None]

        # Sum each term's passage rows with a tree reduction of fan-in 8. Row 0 of each table is padding.
        counts = np.bincount(passages.ravel(), minlength=NUM_TERMS)
        terms = np.flatnonzero(counts)
        row_indices = np.argsort(passages.ravel(), kind="stable") // passage_length + 1
        counts = counts[terms]
        while len(terms):
            groups, offsets = to_padded_rows(row_indices, lengths_to_offsets(counts), 8)
            table = sum_selected_rows(table, np.pad(groups, ((1, 0), (0, 0))))
            counts = np.diff(offsets)
            starts = offsets[:-1] + 1
            is_done = counts == 1
            self.matrix[terms[is_done]] += (
                table[starts[is_done]] * self._idf[terms[is_done], None]
            )
            terms, counts, row_indices = (
                terms[~is_done],
                counts[~is_done],
                concat_ranges(starts[~is_done], counts[~is_done]),
            )

    def singular_vectors(self, rank: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the top `rank` right singular vectors of A as columns, and their singular values.

        Fewer are returned if A has lower rank.
        """
        sketch = self.matrix.astype(np.float64)
        core = np.zeros((self.matrix.shape[1],) * 2)
        np.add.at(core, self._columns, sketch * self._signs[:, None])
        eigenvalues, eigenvectors = np.linalg.eigh((core + core.T) / 2)
        is_significant = eigenvalues > 1e-6 * eigenvalues.max()
        factor = sketch @ (
            eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])
        )
        gram_eigenvalues, eigenvectors = np.linalg.eigh(factor.T @ factor)
        singular_values = np.sqrt(gram_eigenvalues[::-1][:rank])
        eigenvectors = eigenvectors[:, ::-1][:, :rank]
        return (factor @ (eigenvectors / singular_values)).astype(
            np.float32
        ), singular_values


def _sketch_partition(
    batches: Iterator[pa.RecordBatch], idf: np.ndarray, width: int
) -> Iterator[Columns]:
    sketch = Sketch(idf, width)
    for passages in _passages(batches):
        sketch.add(passages)
    cells = to_binary_array(
        sketch.matrix.ravel(),
        np.arange(_NUM_BANDS + 1) * (sketch.matrix.size // _NUM_BANDS),
    )
    yield {"band": np.arange(_NUM_BANDS), "cells": cells}


def _sum_bands(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for band, cells in zip(batch["band"].to_pylist(), batch["cells"]):
            sums[band] = sums.get(band, 0) + np.frombuffer(
                cells.as_buffer(), np.float32
            ).astype(np.float64)
    yield {
        "band": list(sums),
        "cells": [cells.astype(np.float32).tobytes() for cells in sums.values()],
    }


def sketch_corpus(
    words_df: DataFrame, idf: np.ndarray, n_passages: int, rank: int
) -> Sketch:
    """Sketch all passages in the `words` column, summing the per-partition sketches by band on the executors."""
    width = rank + OVERSAMPLING
    schema = "band BIGINT, cells BINARY"
    n_partitions = max(
        n_passages // PASSAGES_PER_SKETCH,
        words_df.sparkSession.sparkContext.defaultParallelism,
    )
    coalesced = words_df.select("words").coalesce(n_partitions)
    partial_sketches = map_partitions(
        coalesced, partial(_sketch_partition, idf=idf, width=width), schema
    )
    sketch = Sketch(idf, width)
    for band, cells in map_partitions(
        partial_sketches.repartition("band"), _sum_bands, schema
    ).collect():
        sketch.matrix.reshape(_NUM_BANDS, -1)[band] = np.frombuffer(cells, np.float32)
    return sketch
