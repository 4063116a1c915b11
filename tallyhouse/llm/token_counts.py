"""Exact token counts. Large texts are split into overlapping chunks, encoded in separate tasks and merged.

A tokenizer scans a text from left to right for pre-tokens and encodes each independently, so two scans that start a
pre-token at the same character agree from that point on. The first chunk is scanned exactly like the full text. If it
shares a complete pre-token with the next chunk (same offsets and ids, away from both chunk edges), the next chunk is
correct from that boundary onward, and likewise for later chunks. Counts are never estimated.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.expressions import cols, over
from tallyhouse.operators.joins import semi_join, lookup_join, union_by_name
from tallyhouse.sources.scratch import stage

from .corpus import read_table, select_clean_text
from .tasks import Columns, iter_blocks, map_blocks, map_partitions
from .tokenizer import TextEncoder, text_encoder, read_vocabulary_file

CHUNK_CHARS = 32_768
OVERLAP_CHARS = 256
OVERLAP_GROWTH_FACTOR = 8
# Encoding with offsets takes over a second per megabyte, so a default-sized Spark partition would take minutes.
BYTES_PER_TASK = 2 << 20
MAX_TASKS = 100_000
# Upper bound on the lookahead of any pre-tokenizer pattern, in characters.
_LOOK_AHEAD = 8


def _split_into_chunks(
    batches: Iterator[pa.RecordBatch], size: int, overlap: int
) -> Iterator[Columns]:
    """Split texts into overlapping chunks, deduplicating within the task to avoid shuffling duplicate texts."""
    seen = set()
    for block in iter_blocks(batches, "text"):
        digests = block["digest"].to_pylist()
        new_texts = {
            digest: text
            for digest, text in zip(digests, block["text"].to_pylist())
            if digest not in seen
        }
        seen.update(new_texts)
        rows = [
            (digest, start, text[start : start + size + overlap])
            for digest, text in new_texts.items()
            for start in range(0, max(len(text) - overlap, 1), size)
        ]
        if rows:
            yield dict(zip(("digest", "start", "text"), zip(*rows)))


def _analyse_chunk(
    encoder: TextEncoder, chunk: str, start: int, overlap: int
) -> tuple[int, dict[int, int], dict[int, int]]:
    """Return a chunk's token count and the stable boundaries in its first and last `overlap` characters.

    Each boundary is keyed by its offset in the full text and a checksum of the pre-token that starts there. The value
    is the number of tokens in the chunk before that boundary.
    """
    encoding = encoder.with_offsets(chunk)
    ids = encoding.ids
    spans = encoding.offsets
    word_ids = encoding.word_ids
    margin = _LOOK_AHEAD + max(map(len, encoder.special_strings), default=0)

    def find_boundaries(low: int, high: int) -> dict[int, int]:
        candidates = range(
            max(bisect_left(spans, (low + margin,)), 1),
            bisect_left(spans, (high - margin,)),
        )
        word_starts = [
            i
            for i in candidates
            if word_ids[i] != word_ids[i - 1] and spans[i - 1][1] <= spans[i][0]
        ]
        boundaries = {}
        for idx, next_idx in pairwise(word_starts):
            checksum_input = np.array(
                [spans[next_idx][0] - spans[idx][0], *ids[idx:next_idx]], "<u4"
            )
            boundaries[(start + spans[idx][0]) << 32 | zlib.crc32(checksum_input)] = idx
        return boundaries

    return (
        len(ids),
        find_boundaries(0, overlap),
        find_boundaries(len(chunk) - overlap, len(chunk)),
    )


def _encode_chunks(
    batches: Iterator[pa.RecordBatch], definition: bytes, overlap: int
) -> Iterator[Columns]:
    encoder = text_encoder(definition)
    for block in iter_blocks(batches, "text"):
        chunks = zip(block["text"].to_pylist(), block["start"].to_pylist())
        counts, heads, tails = zip(
            *(_analyse_chunk(encoder, chunk, start, overlap) for chunk, start in chunks)
        )
        yield {
            "digest": block["digest"],
            "start": block["start"],
            "n": counts,
            "head": heads,
            "tail": tails,
        }


def estimate_encoding_tasks(sizes_df: DataFrame) -> int:
    """Estimate the task count from the distinct `digest` and `n_bytes` rows, with at least one task per core."""
    (n_bytes,) = (
        sizes_df.select("digest", "n_bytes")
        .distinct()
        .selectExpr("coalesce(sum(n_bytes), 0)")
        .first()
    )
    return max(
        min(-(-n_bytes // BYTES_PER_TASK), MAX_TASKS),
        sizes_df.sparkSession.sparkContext.defaultParallelism,
    )


def count_chunked_tokens(
    texts_df: DataFrame, definition: bytes, size: int, overlap: int, n_tasks: int
) -> DataFrame:
    """Return `n_tokens` per text `digest`, or null if two adjacent chunks share no stable boundary."""
    chunks_df = map_partitions(
        texts_df,
        partial(_split_into_chunks, size=size, overlap=overlap),
        "digest BINARY, start BIGINT, text STRING",
    )
    # A single shuffle both distributes each text's chunks across tasks and deduplicates them.
    encoded_df = map_partitions(
        chunks_df.repartition(n_tasks, "digest", "start").distinct(),
        partial(_encode_chunks, definition=definition, overlap=overlap),
        "digest BINARY, start BIGINT, n BIGINT, head MAP<BIGINT, INT>, tail MAP<BIGINT, INT>",
    )
    adjacent_df = encoded_df.select(
        *cols("*", next_head=f"lead(head) {over(['digest'], ['start'])}")
    )
    boundary_expr = "array_min(array_intersect(map_keys(tail), map_keys(next_head)))"
    partial_counts_df = adjacent_df.select(
        *cols(
            "digest",
            share=f"IF(next_head IS NULL, n, tail[{boundary_expr}] - next_head[{boundary_expr}])",
        )
    )
    return partial_counts_df.groupBy("digest").agg(
        *cols(
            n_tokens="IF(count(share) = count(*), sum(share), NULL)",
            n_chunks="count(*)",
            overlap=f"{overlap}L",
        )
    )


def _count_unchunked_tokens(values: pa.Array, definition: bytes) -> Columns:
    return {"n_tokens": np.diff(text_encoder(definition).encode(values)[1])}


def count_tokens(
    docs_df: DataFrame,
    tokenizer: str | None = None,
    chunk_chars: int = CHUNK_CHARS,
    overlap_chars: int = OVERLAP_CHARS,
) -> DataFrame:
    """Return `doc_id`, `n_bytes` and `n_tokens` per row, plus the `n_chunks` and `overlap` used to encode the text.

    If a text's chunks cannot be aligned (e.g. inside a very long word), it is retried with larger overlaps until they
    align or it fits in one chunk. Null and empty texts have zero tokens. Duplicate rows and null ids are counted like
    any other row, extra columns are ignored regardless of name, and empty input returns no rows.
    """
    if overlap_chars < 1:
        raise ValueError("chunks have to overlap")
    definition = read_vocabulary_file(tokenizer)
    fits_in_chunk = f"coalesce(octet_length(text), 0) <= {chunk_chars}"
    n_bytes_expr = "bigint(octet_length(text)) AS n_bytes"
    small_df, large_df = (
        select_clean_text(docs_df.filter(condition)).selectExpr("*", n_bytes_expr)
        for condition in (fits_in_chunk, f"NOT {fits_in_chunk}")
    )
    small_counts_df = map_blocks(
        small_df,
        "text",
        partial(_count_unchunked_tokens, definition=definition),
        "n_tokens BIGINT",
    )

    large_df = large_df.select(*cols("*", digest="unhex(sha2(text, 256))"))
    sizes_df = stage(large_df.drop("text"))
    pending_df = large_df
    n_tasks = estimate_encoding_tasks(sizes_df)
    overlap = overlap_chars
    completed_dfs = []
    while True:
        size = max(chunk_chars, 2 * overlap)
        counts_df = stage(
            count_chunked_tokens(
                pending_df.select("digest", "text"), definition, size, overlap, n_tasks
            )
        )
        completed_dfs.append(counts_df.filter("n_tokens IS NOT NULL"))
        failed_df = counts_df.filter("n_tokens IS NULL")
        if failed_df.isEmpty():
            break
        pending_df = semi_join(large_df, failed_df, "digest")
        overlap = overlap * OVERLAP_GROWTH_FACTOR
        n_tasks = estimate_encoding_tasks(semi_join(sizes_df, failed_df, "digest"))
    large_counts_df = lookup_join(
        sizes_df, union_by_name(*completed_dfs), "digest"
    ).drop("digest")
    return union_by_name(
        small_counts_df.select(*cols("*", n_chunks="1L", overlap="0L")), large_counts_df
    )


def document_token_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    tokenizer: str | None = None,
    context_tokens: int = 2048,
) -> DataFrame:
    """Count the tokens in each document and flag documents that exceed the model's context window."""
    counts_df = count_tokens(read_table(spark, data_dir, "documents"), tokenizer)
    return counts_df.selectExpr(
        "doc_id",
        "n_bytes",
        "n_tokens",
        f"n_tokens > {context_tokens} AS over_limit",
        "n_chunks",
    )
