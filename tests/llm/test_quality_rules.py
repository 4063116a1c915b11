from __future__ import annotations

import math
import random
import re
from collections import Counter
from functools import cache
from string import punctuation

import pyarrow.parquet as pq
import pytest

from tallyhouse.llm import quality_rules
from tallyhouse.llm.quality_rules import (
    drop_low_quality,
    fit_log_ratios,
    evaluate_quality,
    sample_trusted_documents,
)

from .samples import EDGE_CASE_ROWS, VOCABULARY, collect_row_counts, run_sql

STATISTICS_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_reference_statistics(doc_id, text):
    words = re.findall(r"\S+", text := text or "", re.ASCII)
    lines = [line for line in text.split("\n") if re.search(r"\S", line, re.ASCII)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    stats = (
        len(words),
        len("".join(words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        n_repeat_words,
    )
    return doc_id, *stats, len(words) < 50 or 2 * n_repeat_words > len(words)


@pytest.fixture(scope="module")
def verdicts(spark, sample_dir):
    return quality_rules.document_quality_verdicts(spark, sample_dir)


def test_sample_statistics_match_reference_sql(verdicts, sample_dir):
    documents = pq.read_table(f"{sample_dir}/documents.parquet")
    assert collect_row_counts(verdicts, *STATISTICS_COLUMNS) == run_sql(
        quality_rules.TEXT_STATISTICS_SQL, documents=documents
    )


def test_plan_has_no_python_udfs(verdicts):
    assert not re.search(
        "Python|Pandas|Arrow", verdicts._jdf.queryExecution().executedPlan().toString()
    )


def test_verdicts_match_held_out_labels(spark, sample_dir):
    docs_df, labels_df = (
        spark.read.parquet(f"{sample_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    evaluated_df = evaluate_quality(
        docs_df,
        fit_log_ratios(
            docs_df,
            sample_trusted_documents(docs_df, labels_df.where("doc_id % 2 = 0")),
        ),
    )
    confusion = collect_row_counts(
        evaluated_df.join(labels_df, "doc_id").where(
            "doc_id % 2 = 1 AND NOT base_failed"
        ),
        "quality",
        "kept",
    )
    assert set(confusion) == {(1, True), (0, False)}


def test_score_is_mean_log_ratio_of_smoothed_multinomials(table):
    def extract_ngrams(text):
        return [*(tokens := text.split()), *zip(tokens, [*tokens[1:], None])]

    texts = ["a b a c", "a b b", "c $$ c $$ c"]
    raw_counts = Counter(ngram for text in texts for ngram in extract_ngrams(text))
    trusted_counts = Counter(extract_ngrams(texts[0]))
    log_ratios = {
        ngram: math.log(
            (trusted_counts[ngram] + 3)
            / (raw_counts[ngram] * trusted_counts.total() / raw_counts.total() + 3)
        )
        for ngram in raw_counts
    }
    docs_df = table(enumerate(texts))
    results = (
        evaluate_quality(docs_df, fit_log_ratios(docs_df, docs_df.where("doc_id = 0")))
        .orderBy("doc_id")
        .collect()
    )
    expected = [
        sum(map(log_ratios.get, extract_ngrams(text))) / len(extract_ngrams(text))
        for text in texts
    ]
    assert [row.log_ratio for row in results] == pytest.approx(expected, abs=1e-6)


@cache
def murmur(data: bytes, seed: int = 42) -> int:
    """Compute Spark's `hash`: 32-bit MurmurHash3, with each tail byte treated as a signed word."""

    def rotate_left(value: int, bits: int) -> int:
        return (value << bits | value % 2**32 >> 32 - bits) % 2**32

    aligned_length = len(data) // 4 * 4
    for word in [data[i : i + 4] for i in range(0, aligned_length, 4)] + [
        bytes([byte]) for byte in data[aligned_length:]
    ]:
        mixed = (
            rotate_left(int.from_bytes(word, "little", signed=True) * 0xCC9E2D51, 15)
            * 0x1B873593
        )
        seed = (rotate_left(seed ^ mixed, 13) * 5 + 0xE6546B64) % 2**32
    seed ^= len(data)
    for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)):
        seed = (seed ^ seed >> shift) * factor % 2**32
    return seed


def test_sample_scores_and_verdicts_match_reference_implementation(verdicts, sample):
    def compute_buckets(text: str) -> list[int]:
        escaped_punctuation = re.escape(punctuation).encode()
        tokens = re.findall(
            rb"[^\s%b]+|[%b]+" % (escaped_punctuation, escaped_punctuation),
            text.encode(),
        )
        bigram_seeds = [murmur(bytes(4), murmur(token)) for token in tokens]
        hashes = [
            *map(murmur, tokens),
            *map(murmur, tokens[1:], bigram_seeds),
            *bigram_seeds[-1:],
        ]
        return [value % quality_rules.NUM_BUCKETS for value in hashes]

    doc_buckets = {
        row["doc_id"]: compute_buckets(row["text"]) for row in sample("documents")
    }
    raw_counts = Counter(
        bucket for buckets in doc_buckets.values() for bucket in buckets
    )
    trusted_counts = Counter(
        bucket
        for row in sample("labels")
        if row["quality"] == 1
        for bucket in doc_buckets[row["doc_id"]]
    )
    scale = trusted_counts.total() / raw_counts.total()
    log_ratios = {
        bucket: math.log((trusted_counts[bucket] + 3) / (count * scale + 3))
        for bucket, count in raw_counts.items()
    }
    scores = {
        doc_id: sum(map(log_ratios.get, buckets)) / max(len(buckets), 1)
        for doc_id, buckets in doc_buckets.items()
    }
    base_failed = {
        row["doc_id"]: compute_reference_statistics(None, row["text"])[-1]
        for row in sample("documents")
    }
    results = verdicts.collect()
    assert {row.doc_id: row.log_ratio for row in results} == pytest.approx(
        scores, abs=1e-6
    )
    assert {row.doc_id for row in results if row.kept} == {
        doc_id
        for doc_id in scores
        if scores[doc_id] >= -0.25 and not base_failed[doc_id]
    }


def test_thresholds_are_inclusive(table):
    words = VOCABULARY[:100]
    texts = [words[:49], words[:50], words[:45] + words[:15], words[:44] + words[:15]]
    docs_df = table(enumerate(map(" ".join, texts)))
    assert collect_row_counts(
        drop_low_quality(docs_df, [-250_000], min_log_ratio=-0.25), "doc_id"
    ) == {(1,): 1, (2,): 1}
    assert drop_low_quality(docs_df, [-250_001], min_log_ratio=-0.25).count() == 0


def test_handles_edge_case_and_repetitive_rows(table, caplog):
    random_choices = random.Random(0).choices
    rows = [
        *EDGE_CASE_ROWS,
        *(
            (200 + n, "".join(random_choices(["a ", "b ", "A#\n", "|\t", "\n"], k=n)))
            for n in range(150)
        ),
    ]
    docs_df = table(rows)
    log_ratios = fit_log_ratios(
        docs_df,
        sample_trusted_documents(
            docs_df, table([(None, 1), (1, None)], "doc_id BIGINT, quality INT")
        ),
    )
    assert set(log_ratios) == {0} and "no trusted text" in caplog.text
    assert collect_row_counts(
        evaluate_quality(docs_df, log_ratios), *STATISTICS_COLUMNS
    ) == Counter(compute_reference_statistics(*row) for row in rows)
    filtered_df = drop_low_quality(docs_df, log_ratios)
    assert filtered_df.dtypes == docs_df.dtypes
    assert collect_row_counts(filtered_df, "doc_id", "text", "kept") == Counter(
        (*row, "extra") for row in rows if not compute_reference_statistics(*row)[-1]
    )


def test_handles_empty_input(table):
    assert (
        evaluate_quality(table([]), fit_log_ratios(table([]), table([]))).count() == 0
    )
