"""Align two tokenizations of a corpus for cross-tokenizer model distillation.

Every text is encoded with a leading space by a byte-level tokenizer (A) and a SentencePiece model (B), treating
special token strings as plain text. Token boundaries shared by A and B split the tokens into *groups*. An A token
and a B token whose byte spans overlap form a *link*.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache, partial
from hashlib import sha256
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from tallyhouse.functions.arithmetic import total
from tallyhouse.functions.expressions import cols, over
from tallyhouse.operators.joins import union_by_name
from tallyhouse.sources.scratch import stage, staged

from .corpus import read_table, select_clean_text
from .pieces import DEFAULT_MODEL
from .segments import DEFAULT_BYTE_TOKENIZER
from .tasks import Columns, map_blocks
from .token_spans import TokenizerPair, TokenBatch
from .tokenizer import read_vocabulary_file
from .words import offsets_to_run_ids, get_raw_bytes

MAX_BROADCAST_PAIRS = 1_000_000
_BLOCK_BYTES = 2 << 20
_ID_BITS = 20
_SPANS_SCHEMA = "a_ids ARRAY<INT>, a_ends ARRAY<INT>, b_ids ARRAY<INT>, b_ends ARRAY<INT>, group_ends ARRAY<INT>, "
_SPANS_SCHEMA += "links ARRAY<STRUCT<a: INT, b: INT>>"
_SUMMARY_SCHEMA = (
    "n_a BIGINT, n_b BIGINT, n_groups BIGINT, n_links BIGINT, groups_sha256 STRING, "
)
_SUMMARY_SCHEMA += "pairs ARRAY<BIGINT>, times ARRAY<INT>"


@lru_cache(maxsize=1)
def _format_ids(n_ids: int) -> pa.Array:
    """Build a lookup table with three strings per id: the decimal id followed by `,`, `|` or `;`."""
    return pa.array(
        [f"{token_id}{delimiter}" for token_id in range(n_ids) for delimiter in ",|;"]
    )


class Alignment:
    """The groups and links for a batch of concatenated texts.

    Both token sequences cover the same bytes, so each distinct token end offset ends exactly one link.
    """

    def __init__(self, a: TokenBatch, b: TokenBatch, n_ids: int):
        self._a, self._b, self._n_ids = a, b, n_ids
        self._text_starts = np.append(0, a.ends)[a.offsets]
        end_flags = np.zeros(self._text_starts[-1] + 1, np.uint8)
        end_flags[a.ends] = 1
        end_flags[b.ends] += 2
        self._link_ends = np.flatnonzero(end_flags > 0)
        end_flags = end_flags[self._link_ends]
        # A link's token index on each side is the number of that side's tokens that ended earlier.
        self._link_a, self._link_b = (
            np.cumsum(ends, dtype=np.int32) - ends
            for ends in (end_flags & 1, end_flags >> 1)
        )
        self._closing_links = np.flatnonzero(end_flags == 3)
        self._link_offsets = np.searchsorted(
            self._link_ends, self._text_starts, "right"
        )
        self._group_offsets = np.searchsorted(self._closing_links, self._link_offsets)

    def spans(self) -> Columns:
        """Return token ids, end byte offsets and links, with positions relative to each text."""

        def to_relative_ends(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
            return pa.ListArray.from_arrays(
                offsets,
                (values - self._text_starts[offsets_to_run_ids(offsets)]).astype(
                    np.int32
                ),
            )

        a = self._a
        b = self._b
        text_indices = offsets_to_run_ids(self._link_offsets)
        token_indices = (
            self._link_a - a.offsets[text_indices],
            self._link_b - b.offsets[text_indices],
        )
        links = pa.StructArray.from_arrays(
            [indices.astype(np.int32) for indices in token_indices], ["a", "b"]
        )
        return {
            "a_ids": pa.ListArray.from_arrays(a.offsets, a.ids),
            "a_ends": to_relative_ends(a.ends, a.offsets),
            "b_ids": pa.ListArray.from_arrays(b.offsets, b.ids),
            "b_ends": to_relative_ends(b.ends, b.offsets),
            "group_ends": to_relative_ends(
                self._link_ends[self._closing_links], self._group_offsets
            ),
            "links": pa.ListArray.from_arrays(self._link_offsets, links),
        }

    def _group_digests(self) -> list[str]:
        a_stops, b_stops = (
            indices[self._closing_links] + 1 for indices in (self._link_a, self._link_b)
        )
        run_lengths = np.column_stack(
            [np.diff(a_stops, prepend=0), np.diff(b_stops, prepend=0)]
        ).ravel()
        is_b = np.tile([False, True], len(a_stops)).repeat(run_lengths)
        lookup_indices = np.empty(len(is_b), np.int32)
        lookup_indices[np.flatnonzero(~is_b)], lookup_indices[np.flatnonzero(is_b)] = (
            3 * self._a.ids,
            3 * self._b.ids,
        )
        lookup_indices += (is_b != np.append(is_b[1:], False)) * (is_b + np.uint8(1))
        serialized, byte_offsets = get_raw_bytes(
            _format_ids(self._n_ids).take(lookup_indices)
        )
        bounds = pairwise(byte_offsets[self._a.offsets + self._b.offsets].tolist())
        return [
            sha256(serialized[start : end - 1]).hexdigest() if end > start else ""
            for start, end in bounds
        ]

    def _linked_pairs(self) -> Columns:
        """Return each text's distinct id `pairs`, each packed into one integer, and their link counts (`times`)."""
        pairs = (
            self._a.ids[self._link_a].astype(np.int64) << _ID_BITS
            | self._b.ids[self._link_b]
        )
        for start, end in pairwise(self._link_offsets.tolist()):
            pairs[start:end].sort()
        is_run_start = np.ones(len(pairs) + 1, bool)
        is_run_start[1:-1] = pairs[1:] != pairs[:-1]
        is_run_start[self._link_offsets] = True
        run_starts = np.flatnonzero(is_run_start)
        split_by_text = partial(
            pa.ListArray.from_arrays, np.searchsorted(run_starts, self._link_offsets)
        )
        return {
            "pairs": split_by_text(pairs[run_starts[:-1]]),
            "times": split_by_text(np.diff(run_starts).astype(np.int32)),
        }

    def summary(self) -> Columns:
        """Return the counts, group digest and linked pairs of each text."""
        offsets = (
            self._a.offsets,
            self._b.offsets,
            self._group_offsets,
            self._link_offsets,
        )
        counts = dict(zip(("n_a", "n_b", "n_groups", "n_links"), map(np.diff, offsets)))
        return {
            **counts,
            "groups_sha256": self._group_digests(),
            **self._linked_pairs(),
        }


@lru_cache(maxsize=1)
def _load_tokenizers(definition: bytes, model: bytes) -> TokenizerPair:
    """Load the tokenizers, cached per process for reuse across tasks."""
    return TokenizerPair(definition, model)


def _align_block(
    values: pa.Array, files: tuple[bytes, bytes], view: Callable[[Alignment], Columns]
) -> Columns:
    tokenizer_pair = _load_tokenizers(*files)
    return view(Alignment(*tokenizer_pair.tokens(values), tokenizer_pair.n_ids))


def _align_documents(
    docs: DataFrame,
    tokenizer: str | None,
    model: str | None,
    view: Callable[[Alignment], Columns],
    schema: str,
) -> DataFrame:
    files = read_vocabulary_file(
        tokenizer, DEFAULT_BYTE_TOKENIZER
    ), read_vocabulary_file(model, DEFAULT_MODEL)
    # Validate the files on the driver to fail fast, before any task starts.
    TokenizerPair(*files)
    return map_blocks(
        select_clean_text(docs),
        "text",
        partial(_align_block, files=files, view=view),
        schema,
        _BLOCK_BYTES,
    )


def align_tokens(
    docs: DataFrame, tokenizer: str | None = None, model: str | None = None
) -> DataFrame:
    """Return `doc_id`, `a_ids`, `a_ends`, `b_ids`, `b_ends`, `group_ends` and `links` for each row.

    Ends are byte offsets into the space-prefixed text, and links are pairs of zero-based token indices. A text has no
    tokens if it is null or empty, or if either tokenizer fails to round-trip its bytes, as with a literal U+2581.
    Texts are never truncated. Duplicate rows and null ids get no special handling, extra columns are ignored
    regardless of name, and empty input returns no rows. No shuffle is required.
    """
    return _align_documents(docs, tokenizer, model, Alignment.spans, _SPANS_SCHEMA)


def _explode_pairs(summaries: DataFrame, *passthrough_cols: str) -> DataFrame:
    exploded = summaries.selectExpr(
        *passthrough_cols, "times", "posexplode(pairs) AS (place, pair)"
    )
    return exploded.selectExpr(*passthrough_cols, "pair", "times[place] AS times")


def _count_pairs(summaries: DataFrame) -> DataFrame:
    """Count links per pair and flag the best pairs per B id. Each window partition has at most one row per A id."""
    counts = _explode_pairs(summaries).groupBy("pair").agg(*cols(n_links="sum(times)"))
    return counts.select(
        *cols(
            "*", is_best=f"n_links = max(n_links) {over([f'pair % {1 << _ID_BITS}'])}"
        )
    )


def count_links(
    docs: DataFrame, tokenizer: str | None = None, model: str | None = None
) -> DataFrame:
    """Build the translation table: corpus-wide `n_links` and an `is_best` flag per linked (`a_id`, `b_id`) pair.

    A pair is best if it has the most links for its B id, including ties. Edge cases are handled as in `align_tokens`.
    """
    counts = _count_pairs(
        _align_documents(docs, tokenizer, model, Alignment.summary, _SUMMARY_SCHEMA)
    )
    id_cols = cols(
        a_id=f"int(pair DIV {1 << _ID_BITS})", b_id=f"int(pair % {1 << _ID_BITS})"
    )
    return counts.select(*id_cols, "n_links", "is_best")


def _most_frequent_pairs(counts: DataFrame, max_pairs: int) -> DataFrame:
    """Return up to `max_pairs` of the most frequent pairs, keeping or dropping each log2 count bucket as a whole."""
    bucket = "int(log2(n_links))"
    histogram = sorted(counts.groupBy(*cols(bucket)).count().collect(), reverse=True)
    excluded = (
        row[0]
        for row, cum_count in zip(histogram, accumulate(row[1] for row in histogram))
        if cum_count > max_pairs
    )
    return counts.filter(f"{bucket} > {next(excluded, -1)}")


def _score_links(
    summaries: DataFrame, counts: DataFrame, most_broadcast_pairs: int
) -> DataFrame:
    """Score each row's links. To avoid skew, frequent pairs use a broadcast join and only rare pairs are shuffled."""
    score_exprs = cols(
        n_best=total("times", "is_best"), count_sum=total("times * n_links")
    )
    joined = _explode_pairs(summaries, "row").join(
        broadcast(_most_frequent_pairs(counts, most_broadcast_pairs)), "pair", "left"
    )
    grouped = joined.groupBy(*cols("row", pair="IF(n_links IS NULL, pair, NULL)"))
    partial_scores = stage(grouped.agg(*score_exprs, *cols(times="sum(times)")))
    rare_scores = (
        partial_scores.select("row", "pair", "times")
        .join(counts, "pair")
        .groupBy("row")
        .agg(*score_exprs)
    )
    return (
        union_by_name(partial_scores, rare_scores)
        .groupBy("row")
        .agg(*cols(n_best="sum(n_best)", count_sum="sum(count_sum)"))
    )


def score_alignments(
    docs: DataFrame,
    tokenizer: str | None = None,
    model: str | None = None,
    most_broadcast_pairs: int = MAX_BROADCAST_PAIRS,
) -> DataFrame:
    """Return each row's alignment size and scores for how frequent its links are across the corpus.

    `n_a`, `n_b`, `n_groups` and `n_links` are the lengths of the `align_tokens` arrays. `n_best` counts the links that
    `count_links` flags as best, and `count_sum` sums the corpus-wide pair count over all links. `groups_sha256` is the
    digest of the groups serialised as `a1,a2|b1;a3|b2,b3`. A text without tokens gets zeros and an empty digest.
    Duplicate rows are each returned and counted. Other edge cases are handled as in `align_tokens`.

    The texts are read and encoded once. The result does not depend on `most_broadcast_pairs`.
    """
    summaries = _align_documents(
        docs, tokenizer, model, Alignment.summary, _SUMMARY_SCHEMA
    )
    # Assign row ids before materialising, so that all downstream tasks see the same ids.
    with staged(
        summaries.select(*cols("*", row="monotonically_increasing_id()")), "zstd"
    ) as indexed:
        scores = _score_links(
            indexed, stage(_count_pairs(indexed)), most_broadcast_pairs
        )
        size_cols = cols("doc_id", "n_a", "n_b", "n_groups", "n_links")
        score_cols = cols(
            n_best="coalesce(n_best, 0)", count_sum="coalesce(count_sum, 0)"
        )
        return stage(
            indexed.join(scores, "row", "left").select(
                *size_cols, *score_cols, "groups_sha256"
            )
        )


def document_token_alignment(
    spark: SparkSession,
    data_dir: str,
    *,
    tokenizer: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Align each document's tokens across two tokenizers and score its links by corpus frequency."""
    return score_alignments(read_table(spark, data_dir, "documents"), tokenizer, model)
