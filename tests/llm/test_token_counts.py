from __future__ import annotations

from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings

from tallyhouse.llm.token_counts import (
    BYTES_PER_TASK,
    count_tokens,
    document_token_counts,
    estimate_encoding_tasks,
)
from tallyhouse.llm.tokenizer import text_encoder, read_vocabulary_file

from .samples import (
    EDGE_CASE_ROWS,
    collect_row_counts,
    generate_text,
    generate_edge_case_text,
    edge_case_text_strategy,
)


def test_sample_counts_match_reference_tokenizer(
    spark, sample_dir, sample, library_ids
):
    counts = {
        row["doc_id"]: (len(row["text"].encode()), len(library_ids(row["text"])))
        for row in sample("documents")
    }
    actual = collect_row_counts(
        document_token_counts(spark, sample_dir),
        "doc_id",
        "n_bytes",
        "n_tokens",
        "over_limit",
    )
    assert actual == Counter(
        (doc_id, size, n, n > 2048) for doc_id, (size, n) in counts.items()
    )


@settings(max_examples=300)
@given(edge_case_text_strategy)
def test_per_word_encoding_matches_full_text_encoding(library_ids, text):
    assert text_encoder(read_vocabulary_file(None)).encode(pa.array([text]))[
        0
    ].tolist() == library_ids(text)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_counts_are_exact_for_any_chunk_boundary(
    table, vocabularies, library_ids, name
):
    rows = [
        (
            seed,
            generate_edge_case_text(seed, 300).replace("ab" * 40, "ab" * (seed % 40)),
        )
        for seed in range(400)
    ]
    counts = count_tokens(
        table(rows), str(vocabularies / name), chunk_chars=128, overlap_chars=64
    ).collect()
    assert {row.doc_id: row.n_tokens for row in counts} == {
        seed: len(library_ids(text, name)) for seed, text in rows
    }
    assert sum(row.n_chunks > 2 for row in counts) > 50


def test_chunk_overlap_grows_only_when_needed(table, library_ids):
    rows = [
        (1, generate_text(1, 3000)),
        (2, f"{generate_text(2, 1500)} {'la' * 700} {generate_text(3, 1500)}"),
        (3, "la" * 5000),
    ]
    counts = {
        row.doc_id: row
        for row in count_tokens(
            table(rows), chunk_chars=1000, overlap_chars=100
        ).collect()
    }
    assert [counts[doc_id].n_tokens for doc_id, _ in rows] == [
        len(library_ids(text)) for _, text in rows
    ]
    assert counts[1].overlap == 100 and counts[1].n_chunks > 10
    assert counts[2].overlap > 100 and counts[2].n_chunks > 1
    assert counts[3].n_chunks == 1


def test_task_count_scales_with_distinct_text_size(spark):
    def estimate_tasks(n_rows: int, n_texts: int) -> int:
        return estimate_encoding_tasks(
            spark.range(n_rows).selectExpr(
                f"id % {n_texts} AS digest", f"{BYTES_PER_TASK}L AS n_bytes"
            )
        )

    cores = spark.sparkContext.defaultParallelism
    assert [
        estimate_tasks(5000, 5000),
        estimate_tasks(5000, 1000),
        estimate_tasks(5000, 1),
        estimate_tasks(0, 1),
    ] == [5000, 1000, cores, cores]


def test_duplicates_of_chunked_text_get_same_count(table, configure, library_ids):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"})
    rows = [(doc_id, generate_text(doc_id % 2, 600)) for doc_id in range(40)]
    counts_df = count_tokens(
        table(rows).repartition(2), chunk_chars=1000, overlap_chars=100
    )
    assert collect_row_counts(counts_df, "doc_id", "n_tokens") == Counter(
        (doc_id, len(library_ids(text))) for doc_id, text in rows
    )


def test_handles_edge_case_rows(table, library_ids):
    expected = Counter(
        (doc_id, len((text or "").encode()), len(library_ids(text)))
        for doc_id, text in EDGE_CASE_ROWS
    )
    assert (
        collect_row_counts(
            count_tokens(table(EDGE_CASE_ROWS * 2)), "doc_id", "n_bytes", "n_tokens"
        )
        == expected + expected
    )


def test_handles_empty_input(table):
    assert count_tokens(table([])).count() == 0
