"""Detect copied or paraphrased benchmark items in a corpus, so that a model is not evaluated on its training data.

Every document window is compared with every benchmark passage in a latent space. The space is fitted on all passages
from both sources, with the benchmark given the same total weight as the corpus, so that it preserves the directions
that distinguish items. Windows with high cosine similarity become candidates, which are then verified using their
longest common subsequence (LCS) with the passage and the item's answer. Only verbatim copies get a second,
exact-match search, so that they cannot be missed when the latent space separates items poorly.
"""

from __future__ import annotations

from collections.abc import Iterator
from copy import deepcopy
from dataclasses import dataclass
from functools import partial
from math import comb, log

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.expressions import cols
from tallyhouse.operators.joins import lookup_join, union_by_name
from tallyhouse.operators.picking import first_per_key
from tallyhouse.operators.ranking import with_running_totals
from tallyhouse.sources.scratch import stage, staged

from . import latent
from .corpus import (
    ROW_KEY_EXPR,
    CLEAN_TEXT_EXPR,
    read_table,
    bloom_anti_join,
    wrap_rows_in_struct,
)
from .tasks import Columns, iter_blocks, map_blocks, map_partitions, slice_by_budget
from .words import (
    to_binary_array,
    lengths_to_offsets,
    offsets_to_run_ids,
    concat_ranges,
)

# Each word of a benchmark passage maps to one bit of a 64-bit mask.
ITEM_PASSAGE_WORDS = 64
# A copy's cosine is roughly sqrt(fraction of the window it fills), so short passages use narrow windows.
_WINDOW_WORDS = np.array([8, 16, latent.PASSAGE_WORDS])
_MIN_FILL_RATIO = 0.75
_MAX_CELLS_PER_BATCH = 1 << 20
_ANCHOR_WORDS = 4
_ANCHOR_BUCKETS = 1 << 20
_HIT_SCHEMA = "key STRING, item_id BIGINT, evidence STRING, cosine DOUBLE, lcs_share DOUBLE, coverage DOUBLE"


@dataclass(frozen=True)
class ContaminationConfig:
    """Settings and thresholds for matching a document span to a benchmark passage.

    rank            number of dimensions in the latent space
    min_cosine      minimum cosine similarity for a window to become a candidate
    min_coverage    minimum fraction of the passage's IDF weight that must occur around the window, in any order
    copy            minimum LCS ratio (the fraction of the passage's words in the LCS) for a `copy`
    exact_words     passages up to this length must match verbatim to be a `copy`, as they can match in order by chance
    paraphrase      minimum LCS ratio for a `paraphrase`, provided the LCS has at least `chance_words` words
    chance_weight   a shorter LCS qualifies if its IDF-based probability of a chance match is below exp(-chance_weight)
    with_answer     minimum LCS ratio when the item's `answer` also appears verbatim
    answer_words    number of trailing words used as the answer for an item that has none
    min_item_words  items shorter than this only match verbatim, and are reported as a `phrase`
    phrases_count   whether a `phrase` match, which may be everyday language, marks a document as contaminated
    block_bytes     size of each broadcast block; a larger benchmark is searched block by block
    """

    rank: int = 128
    min_cosine: float = 0.55
    min_coverage: float = 0.5
    copy: float = 0.9
    exact_words: int = 6
    paraphrase: float = 0.5
    chance_words: int = 11
    with_answer: float = 0.3
    answer_words: int = 5
    min_item_words: int = 4
    block_bytes: int = 2 << 20
    chance_weight: float = 30.0
    phrases_count: bool = False


def compute_lcs_lengths(match_masks: np.ndarray) -> np.ndarray:
    """Return the LCS length per row, using the bit-vector algorithm of Crochemore, Iliopoulos, Pinzon and Reid (2001).

    `match_masks[row, j]` has a bit set for each word of one sequence that equals word j of the other.
    """
    state = np.full(len(match_masks), ~np.uint64(0))
    for mask in match_masks.T:
        state = (state + (state & mask)) | (state & ~mask)
    return np.bitwise_count(~state)


def compute_lcs_weight(match_masks: np.ndarray, weights: np.ndarray) -> float:
    """Return the maximum total weight of any LCS, given one row of `match_masks` and a weight per bit."""
    match_bonus = weights.sum() + 1
    scores = np.zeros(len(weights) + 1)
    for is_match in (
        match_masks[match_masks > 0, None] >> np.arange(len(weights), dtype=np.uint64)
        & 1
    ):
        scores[1:] = np.maximum.accumulate(
            np.maximum(scores[1:], scores[:-1] + is_match * (match_bonus + weights))
        )
    return scores[-1] % match_bonus


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return (
        vectors
        / np.maximum(np.sqrt(np.einsum("ij,ij->i", vectors, vectors)), 1e-20)[:, None]
    )


def _compute_anchor_buckets(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the hash bucket of each n-gram of `width` words along the last axis."""
    ngram_hashes = hashes[..., : max(hashes.shape[-1] - width + 1, 0)]
    for offset in range(1, width):
        ngram_hashes = (
            ngram_hashes * np.uint32(31)
            + hashes[..., offset : offset + ngram_hashes.shape[-1]]
        )
    return ngram_hashes % np.uint32(_ANCHOR_BUCKETS)


class _ExactMatchIndex:
    """Index for finding verbatim copies of passages. Each passage is keyed by its anchor, its rarest short n-gram."""

    def __init__(self, words: np.ndarray, weights: np.ndarray):
        self._words = words
        self._lengths = np.count_nonzero(words, axis=1)
        self._anchors = np.zeros(len(words), np.int64)
        self._files = {}
        widths = np.minimum(self._lengths, _ANCHOR_WORDS)
        for width in np.unique(widths).tolist():
            passage_ids = np.flatnonzero(widths == width)
            self._anchors[passage_ids] = (
                sliding_window_view(weights[passage_ids], width, axis=1)
                .sum(axis=2)
                .argmax(axis=1)
            )
            buckets = _compute_anchor_buckets(words[passage_ids], width)[
                np.arange(len(passage_ids)), self._anchors[passage_ids]
            ]
            is_occupied = np.bincount(buckets, minlength=_ANCHOR_BUCKETS) > 0
            self._files[width] = (
                is_occupied,
                np.sort(buckets),
                passage_ids[np.argsort(buckets)],
            )

    def find(self, hashes: np.ndarray, offsets: np.ndarray) -> set[tuple[int, int]]:
        """Return the (text index, passage index) pairs where the text contains the passage verbatim."""
        matches = set()
        for width, (
            is_occupied,
            sorted_buckets,
            sorted_passage_ids,
        ) in self._files.items():
            buckets = _compute_anchor_buckets(hashes, width)
            positions = np.flatnonzero(is_occupied[buckets])
            bucket_starts, bucket_ends = (
                np.searchsorted(sorted_buckets, buckets[positions], side)
                for side in ("left", "right")
            )
            for batch_slice in slice_by_budget(
                bucket_ends - bucket_starts, _MAX_CELLS_PER_BATCH // ITEM_PASSAGE_WORDS
            ):
                counts = bucket_ends[batch_slice] - bucket_starts[batch_slice]
                anchor_positions = positions[batch_slice].repeat(counts)
                passage_ids = sorted_passage_ids[
                    concat_ranges(bucket_starts[batch_slice], counts)
                ]
                text_ids = np.searchsorted(offsets, anchor_positions, "right") - 1
                starts = anchor_positions - self._anchors[passage_ids]
                candidate_words = hashes.take(
                    starts[:, None] + np.arange(ITEM_PASSAGE_WORDS), mode="clip"
                )
                is_copy = (candidate_words == self._words[passage_ids]).sum(
                    axis=1
                ) == self._lengths[passage_ids]
                is_copy &= (offsets[text_ids] <= starts) & (
                    starts + self._lengths[passage_ids] <= offsets[text_ids + 1]
                )
                matches.update(
                    zip(text_ids[is_copy].tolist(), passage_ids[is_copy].tolist())
                )
        return matches


class BenchmarkIndex:
    """Search index over the passages of a block of benchmark items, including the latent space used to match them."""

    def __init__(
        self,
        items: pa.Table,
        corpus_sketch: latent.Sketch,
        idf: np.ndarray,
        n_passages: int,
        config: ContaminationConfig,
    ):
        def tokenise_column(column: str) -> list[np.ndarray]:
            hashes, offsets = latent.compute_word_hashes(items[column].combine_chunks())
            return np.split(hashes, offsets[1:-1])

        self._rules = config
        self._item_ids = []
        self._answers = []
        passages = []
        for item_id, words, answer in zip(
            items["item_id"].to_pylist(),
            tokenise_column("text"),
            tokenise_column("answer"),
        ):
            if len(words):
                for passage in np.array_split(
                    words, -(-len(words) // ITEM_PASSAGE_WORDS)
                ):
                    passages.append(passage)
                    self._item_ids.append(item_id)
                    self._answers.append(
                        (
                            answer if len(answer) else words[-config.answer_words :]
                        ).tobytes()
                    )
        self._passages = [passage.tobytes() for passage in passages]
        self._lengths = np.array([len(passage) for passage in passages], np.int64)
        self._widths = _WINDOW_WORDS[
            np.searchsorted(_MIN_FILL_RATIO * _WINDOW_WORDS[1:], self._lengths, "right")
        ]
        self._widths[self._lengths < config.min_item_words] = 0
        flat_hashes = np.concatenate([np.zeros(0, np.uint32), *passages])
        words = latent.to_padded_rows(
            flat_hashes, lengths_to_offsets(self._lengths), ITEM_PASSAGE_WORDS
        )[0]
        term_ids = latent.hashes_to_term_ids(words)

        sketch = deepcopy(corpus_sketch)
        sketch.add(term_ids, weight=max(n_passages, 1) / max(len(term_ids), 1))
        self._term_vectors = sketch.singular_vectors(config.rank)[0] * idf[:, None]
        self._vectors = _l2_normalise(
            latent.sum_selected_rows(self._term_vectors, term_ids)
        )
        self._shares = idf[term_ids] / idf[term_ids].sum(
            axis=1, keepdims=True, dtype=np.float64
        )
        self._idf = idf
        self._copies = _ExactMatchIndex(words, idf[term_ids].astype(np.float64))

        passage_ids, positions = np.nonzero(words)
        self._keys, key_indices = np.unique(
            passage_ids << 32 | words[passage_ids, positions], return_inverse=True
        )
        self._places = np.zeros(len(self._keys), np.uint64)
        np.bitwise_or.at(
            self._places, key_indices, np.uint64(1) << positions.astype(np.uint64)
        )

    def candidates(
        self, hashes: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield arrays of text index, start offset, passage index and cosine for windows similar to a passage.

        Each window consists of two adjacent half-windows, so windows overlap by 50%. Term vectors are summed only
        once, for the narrowest half-windows.
        """
        widths = np.unique(self._widths[self._widths > 0]).tolist()
        if not widths:
            return
        rows, row_offsets = latent.to_padded_rows(
            latent.hashes_to_term_ids(hashes), offsets, widths[-1] // 2, least=2
        )
        passage_ids_by_width = {
            width: np.flatnonzero(self._widths == width) for width in widths
        }
        vectors_by_width = {
            width: self._vectors[passage_ids_by_width[width]].T for width in widths
        }
        row_text_ids = offsets_to_run_ids(row_offsets)
        batch_size = max(_MAX_CELLS_PER_BATCH // max(len(self._widths), 512), 64)
        for batch_start in range(0, len(rows), batch_size):
            batch_slice = slice(batch_start, batch_start + batch_size + 1)
            half_vectors = latent.sum_selected_rows(
                self._term_vectors, rows[batch_slice].reshape(-1, widths[0] // 2)
            )
            for width in widths:
                halves_per_row = widths[-1] // width
                while len(half_vectors) > halves_per_row * len(rows[batch_slice]):
                    half_vectors = half_vectors[0::2] + half_vectors[1::2]
                half_text_ids = row_text_ids[batch_slice].repeat(halves_per_row)
                cosines = (
                    _l2_normalise(
                        (half_vectors[:-1] + half_vectors[1:])[
                            : batch_size * halves_per_row
                        ]
                    )
                    @ vectors_by_width[width]
                )
                window_idx, passage_idx = np.divmod(
                    np.flatnonzero(cosines >= self._rules.min_cosine), cosines.shape[1]
                )
                text_ids = half_text_ids[window_idx]
                starts = offsets[text_ids] + (
                    (batch_start - row_offsets[text_ids]) * halves_per_row + window_idx
                ) * (width // 2)
                in_bounds = (text_ids == half_text_ids[window_idx + 1]) & (
                    starts < offsets[text_ids + 1]
                )
                yield text_ids[in_bounds], starts[in_bounds], passage_ids_by_width[
                    width
                ][passage_idx[in_bounds]], cosines[window_idx, passage_idx][in_bounds]

    def _matches(
        self,
        hashes: np.ndarray,
        span_starts: np.ndarray,
        span_ends: np.ndarray,
        passage_ids: np.ndarray,
    ) -> np.ndarray:
        """For each word in each span, return a bitmask of the positions where that word occurs in the passage."""
        positions = span_starts[:, None] + np.arange(
            (span_ends - span_starts).max(initial=0)
        )
        in_bounds = positions < span_ends[:, None]
        lookup_keys = (
            passage_ids.repeat(span_ends - span_starts) << 32
            | hashes[positions[in_bounds]]
        )
        key_indices = np.minimum(
            np.searchsorted(self._keys, lookup_keys), len(self._keys) - 1
        )
        match_masks = np.zeros(positions.shape, np.uint64)
        match_masks[in_bounds] = self._places[key_indices] * (
            self._keys[key_indices] == lookup_keys
        )
        return match_masks

    def _surprise(
        self, passage_id: int, lcs_length: int, match_masks: np.ndarray
    ) -> float:
        """Return the negative log probability that independently drawn words give an equally long and rare LCS."""
        term_ids = latent.hashes_to_term_ids(
            np.frombuffer(self._passages[passage_id], np.uint32)
        )
        # IDF measures rarity per corpus passage; at a single position, a word is PASSAGE_WORDS times rarer.
        weights = self._idf[term_ids].astype(np.float64) + log(latent.PASSAGE_WORDS)
        n_alignments = comb(len(term_ids), lcs_length) * comb(
            self._widths[passage_id] + 2 * len(term_ids), lcs_length
        )
        return compute_lcs_weight(match_masks, weights) - log(n_alignments)

    def _evidence(
        self,
        passage_id: int,
        lcs_length: int,
        match_masks: np.ndarray,
        context_hashes: np.ndarray,
    ) -> str | None:
        config = self._rules
        lcs_share = lcs_length / self._lengths[passage_id]
        allow_gaps = self._lengths[passage_id] > config.exact_words
        if lcs_share >= config.copy and (
            allow_gaps or self._passages[passage_id] in context_hashes.tobytes()
        ):
            return "copy"
        if lcs_share >= config.paraphrase and lcs_length >= config.chance_words:
            return "paraphrase"
        if (
            lcs_share >= config.with_answer
            and self._answers[passage_id] in context_hashes.tobytes()
        ):
            return "answer"
        if lcs_share >= config.paraphrase:
            return (
                "paraphrase"
                if self._surprise(passage_id, lcs_length, match_masks)
                >= config.chance_weight
                else None
            )
        return None

    def search(self, hashes: np.ndarray, offsets: np.ndarray) -> list[tuple]:
        """Return the best hit per text and item as (text index, item_id, evidence, cosine, lcs_share, coverage)."""
        best_hits: dict[tuple, tuple] = {}
        for candidate_arrays in self.candidates(hashes, offsets):
            for batch_start in range(0, len(candidate_arrays[0]), 4096):
                text_ids, starts, passage_ids, cosines = (
                    column[batch_start : batch_start + 4096]
                    for column in candidate_arrays
                )
                passage_lengths = self._lengths[passage_ids]
                span_starts = np.maximum(starts - passage_lengths, offsets[text_ids])
                span_ends = np.minimum(
                    starts + self._widths[passage_ids] + passage_lengths,
                    offsets[text_ids + 1],
                )
                match_masks = self._matches(hashes, span_starts, span_ends, passage_ids)
                matched_bits = (
                    np.bitwise_or.reduce(match_masks, axis=1)
                    .astype("<u8")
                    .view(np.uint8)
                    .reshape(-1, 8)
                )
                coverage = (
                    np.unpackbits(matched_bits, axis=1, bitorder="little")
                    * self._shares[passage_ids]
                ).sum(axis=1)
                covered_rows = np.flatnonzero(coverage >= self._rules.min_coverage)
                for row, lcs_length in zip(
                    covered_rows, compute_lcs_lengths(match_masks[covered_rows])
                ):
                    context_end = min(
                        span_ends[row] + len(self._answers[passage_ids[row]]) // 4,
                        offsets[text_ids[row] + 1],
                    )
                    if evidence := self._evidence(
                        passage_ids[row],
                        lcs_length,
                        match_masks[row],
                        hashes[span_starts[row] : context_end],
                    ):
                        hit = (
                            lcs_length / passage_lengths[row],
                            round(coverage[row], 6),
                            round(float(cosines[row]), 3),
                            evidence,
                        )
                        key = text_ids[row], self._item_ids[passage_ids[row]]
                        best_hits[key] = max(best_hits.get(key, hit), hit)
        for text_id, passage_id in sorted(
            self._copies.find(hashes, offsets),
            key=lambda match: -self._lengths[match[1]],
        ):
            key = text_id, self._item_ids[passage_id]
            if key not in best_hits or best_hits[key][-1] != "copy":
                best_hits[key] = (
                    1.0,
                    1.0,
                    None,
                    "copy" if self._widths[passage_id] else "phrase",
                )
        return [
            (*key, evidence, cosine, lcs_share, coverage)
            for key, (lcs_share, coverage, cosine, evidence) in best_hits.items()
        ]


def _hash_texts(values: pa.Array) -> Columns:
    return {"words": to_binary_array(*latent.compute_word_hashes(values))}


def _search_partition(
    batches: Iterator[pa.RecordBatch], index: Broadcast
) -> Iterator[Columns]:
    for block in iter_blocks(batches, "words", latent.BLOCK_BYTES):
        if hits := index.value.search(*latent.unpack_word_hashes(block["words"])):
            row_indices, *hit_columns = zip(*hits)
            column_names = ("item_id", "evidence", "cosine", "lcs_share", "coverage")
            yield {
                "key": block["key"].take(list(row_indices)),
                **dict(zip(column_names, hit_columns)),
            }


def _iter_benchmark_blocks(
    benchmark_df: DataFrame, block_bytes: int
) -> Iterator[pa.Table]:
    answer_expr = (
        "coalesce(string(answer), '')" if "answer" in benchmark_df.columns else "''"
    )
    items_df = benchmark_df.select(
        *cols(item_id="bigint(item_id)", text=CLEAN_TEXT_EXPR, answer=answer_expr)
    )
    size_expr = "octet_length(text) + octet_length(answer) + 8"
    n_blocks = items_df.selectExpr(
        f"coalesce(sum({size_expr}), 0) DIV {block_bytes} + 1"
    ).first()[0]
    if n_blocks == 1:
        yield items_df.toArrow()
        return
    cumulative_df = stage(
        with_running_totals(items_df, items_df.columns, {"through": size_expr})
    )
    for block_id in range(n_blocks):
        yield cumulative_df.filter(f"through DIV {block_bytes} = {block_id}").toArrow()


def _find_benchmark_hits(
    docs_df: DataFrame, benchmark_df: DataFrame, config: ContaminationConfig
) -> DataFrame:
    """Find benchmark hits. Texts are read once into word hashes, which the IDF, sketch and search passes reuse."""
    keyed_df = docs_df.select(*cols(key=ROW_KEY_EXPR, text=CLEAN_TEXT_EXPR))
    hit_dfs = []
    hashed_df = map_blocks(
        keyed_df, "text", _hash_texts, "words BINARY", latent.BLOCK_BYTES
    )
    with staged(hashed_df) as words_df:
        idf, n_passages = latent.compute_idf(words_df)
        corpus_sketch = latent.sketch_corpus(words_df, idf, n_passages, config.rank)
        for items in _iter_benchmark_blocks(benchmark_df, config.block_bytes):
            index = docs_df.sparkSession.sparkContext.broadcast(
                BenchmarkIndex(items, corpus_sketch, idf, n_passages, config)
            )
            hit_dfs.append(
                stage(
                    map_partitions(
                        words_df, partial(_search_partition, index=index), _HIT_SCHEMA
                    )
                )
            )
            index.destroy()
    return union_by_name(*hit_dfs).select(
        *cols("*", counts=f"{config.phrases_count} OR evidence <> 'phrase'")
    )


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return `doc_id`, `contaminated`, `n_items` matched, and the best-matching item with its evidence for each row.

    The benchmark has `item_id`, `text` and an optional `answer`. Case and punctuation are ignored. Items longer than
    64 words are split into passages, and a match on any passage is enough. Ties go to the lowest item id. A `phrase`
    that does not count as contamination is still reported if nothing else matches. Copies found only by the
    exact-match search have a null cosine.

    Null and empty texts are clean, items with no words match nothing, and texts of any length are searched in full.
    Duplicate rows and null ids are searched like any other row, and extra columns are ignored regardless of name. An
    empty benchmark marks every row as clean, and empty input returns no rows.
    """
    hits_df = _find_benchmark_hits(docs_df, benchmark_df, config)
    item_counts_df = hits_df.groupBy("key").agg(
        *cols(n_items="count(DISTINCT struct(item_id)) FILTER (WHERE counts)")
    )
    hit_order = [
        "counts DESC",
        "lcs_share DESC",
        "coverage DESC",
        "item_id",
        "cosine DESC",
    ]
    best_hits_df = first_per_key(hits_df, ["key"], hit_order).drop("counts")
    joined_df = lookup_join(
        docs_df.select(*cols("doc_id", key=ROW_KEY_EXPR)),
        best_hits_df.join(item_counts_df, "key"),
        "key",
    )
    summary_cols = cols(
        "doc_id",
        contaminated="coalesce(n_items, 0) > 0",
        n_items="coalesce(n_items, 0)",
    )
    return joined_df.select(*summary_cols, *best_hits_df.drop("key").columns)


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Drop the rows that `find_contamination` flags as contaminated, preserving all input columns."""
    contaminated_df = _find_benchmark_hits(docs_df, benchmark_df, config).filter(
        "counts"
    )
    return bloom_anti_join(
        wrap_rows_in_struct(docs_df, key=ROW_KEY_EXPR), contaminated_df, ["key"]
    ).select("row.*")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a copied or paraphrased benchmark item."""
    return find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
