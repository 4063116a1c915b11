"""Quality filtering with heuristic rules and similarity to trusted documents, implemented in Spark SQL.

Similarity is the log-likelihood ratio of two multinomials over hashed unigrams and bigrams, one fitted on trusted
documents and one on the raw corpus (Xie, Santurkar, Ma and Liang, 2023), divided by the text's n-gram count.
This module applies a fixed threshold instead of the paper's sampling step, so results are deterministic.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.expressions import cols, literal
from tallyhouse.operators.joins import lookup_join, union_by_name
from tallyhouse.operators.nested import with_columns_evaluated_once
from tallyhouse.sources.scratch import stage

from .corpus import (
    CLEAN_TEXT_EXPR,
    sample_labelled_documents,
    read_table,
    select_clean_text,
    bloom_anti_join,
    wrap_rows_in_struct,
)

NUM_BUCKETS = 1 << 14
TRUSTED_SAMPLE_SIZE = 100_000
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# In nats per n-gram. Most of a corpus is good, so good texts score near zero and the threshold must be negative.
MIN_LOG_RATIO = -0.25
PSEUDO_COUNT = 3
# Weights are fixed-point integers (millionths), so their sums do not depend on summation order.
_FIXED_POINT_SCALE = 1_000_000

# A token is a run of ASCII punctuation or of other non-whitespace characters. Case is kept, as all-caps is a signal.
_TOKENS_EXPR = f"regexp_extract_all(text, {literal(r'[^\s\p{Punct}]+|\p{Punct}+')}, 0)"
_WORDS_EXPR = f"regexp_extract_all(text, {literal(r'\S+')}, 0)"
_KEY_COLUMNS = ("doc_id", "text_hash")


def _shift_array_expr(array_expr: str, offset: int) -> str:
    return f"slice({array_expr}, {offset + 1}, size({array_expr}))"


def _explode_adjacent_pairs(
    df: DataFrame, array_expr: str, *passthrough_columns: str
) -> DataFrame:
    """Explode an array into one row per element (`this`) and its successor (`next`, null for the last element).

    Spark generates code for the explode as a loop over the array, whereas a lambda would be interpreted.
    """
    with_array = with_columns_evaluated_once(df, listed=array_expr).filter(
        "size(listed) > 0"
    )
    exploded = with_array.selectExpr(
        "*", "explode(sequence(0, size(listed) - 1)) AS place"
    )
    return exploded.selectExpr(
        *passthrough_columns, "listed[place] AS this", "get(listed, place + 1) AS next"
    )


def _ngram_bucket_exprs(num_buckets: int) -> list[str]:
    """Return the hash bucket expressions for the unigram `this` and the bigram (`this`, `next`)."""
    return [
        f"pmod(hash(this), {num_buckets})",
        f"pmod(hash(this, 0, next), {num_buckets})",
    ]


def fit_log_ratios(
    docs: DataFrame, trusted_docs: DataFrame, num_buckets: int = NUM_BUCKETS
) -> list[int]:
    """Return each bucket's log probability ratio between `trusted_docs` and all of `docs`, in millionths.

    Both multinomials are smoothed with the same weight of the uniform distribution, which shrinks rare buckets
    towards zero. If there are no trusted or no raw tokens, every log ratio is zero.
    """

    def count_ngrams(df: DataFrame, corpus_index: int) -> DataFrame:
        tokens = _explode_adjacent_pairs(
            df.select(*cols(text=CLEAN_TEXT_EXPR)), _TOKENS_EXPR
        )
        ngrams = tokens.selectExpr(
            f"stack(2, {', '.join(_ngram_bucket_exprs(num_buckets))}) AS bucket"
        )
        return ngrams.groupBy("bucket").agg(*cols(n="count(*)", side=str(corpus_index)))

    raw_counts, trusted_counts = counts = [0] * num_buckets, [0] * num_buckets
    for bucket, n, corpus_index in union_by_name(
        count_ngrams(docs, 0), count_ngrams(trusted_docs, 1)
    ).collect():
        counts[corpus_index][bucket] = n
    if not sum(raw_counts):
        return [0] * num_buckets
    if not sum(trusted_counts):
        logging.getLogger(__name__).warning(
            "there is no trusted text, so only the base rules will reject anything"
        )
    scale = sum(trusted_counts) / sum(raw_counts)
    return [
        round(
            _FIXED_POINT_SCALE
            * math.log((t + PSEUDO_COUNT) / (r * scale + PSEUDO_COUNT))
        )
        for t, r in zip(trusted_counts, raw_counts)
    ]


def _compute_mean_log_ratios(
    keyed_docs: DataFrame, log_ratios: Sequence[int]
) -> DataFrame:
    weights_expr = f"CAST(split('{','.join(map(str, log_ratios))}', ',') AS ARRAY<INT>)"
    token_score_expr = " + ".join(
        f"{weights_expr}[{bucket}]" for bucket in _ngram_bucket_exprs(len(log_ratios))
    )
    mean_expr = f"sum({token_score_expr}) / (2D * count(*) * {_FIXED_POINT_SCALE})"
    return (
        _explode_adjacent_pairs(keyed_docs, _TOKENS_EXPR, *_KEY_COLUMNS)
        .groupBy(*_KEY_COLUMNS)
        .agg(*cols(log_ratio=mean_expr))
    )


def _count_repeated_words(keyed_docs: DataFrame) -> DataFrame:
    """Count the words covered by a trigram that occurs more than once in its text. Texts with none are omitted.

    Trigrams are sorted within each row so that duplicates are adjacent. Covered positions are set in 64-bit masks.
    """
    zipped_expr = f"arrays_zip(words, {_shift_array_expr('words', 1)}, {_shift_array_expr('words', 2)}, sequence(0, size(words)))"
    trigrams_expr = f"sort_array(slice({zipped_expr}, 1, greatest(size(words) - 2, 0)))"
    adjacent_trigrams = _explode_adjacent_pairs(
        with_columns_evaluated_once(keyed_docs, words=_WORDS_EXPR),
        trigrams_expr,
        *_KEY_COLUMNS,
    ).select(*_KEY_COLUMNS, "this.*", "next.*")
    duplicate_pairs = adjacent_trigrams.toDF(
        *_KEY_COLUMNS, "a", "b", "c", "at", "x", "y", "z", "again_at"
    ).filter("a = x AND b = y AND c = z")
    covered_positions = duplicate_pairs.selectExpr(
        *_KEY_COLUMNS,
        "explode(sequence(at, at + 2) || sequence(again_at, again_at + 2)) AS place",
    )
    masks = covered_positions.groupBy(*cols(*_KEY_COLUMNS, "place DIV 64")).agg(
        *cols(mask="bit_or(shiftleft(1L, place % 64))")
    )
    return masks.groupBy(*_KEY_COLUMNS).agg(
        *cols(n_repeat_words="sum(bit_count(mask))")
    )


def _compute_text_statistics(keyed_docs: DataFrame) -> DataFrame:
    lines_expr = f"filter(split(text, '\\n'), line -> line RLIKE {literal(r'\S')})"
    return with_columns_evaluated_once(
        with_columns_evaluated_once(keyed_docs, lines=lines_expr), words=_WORDS_EXPR
    ).select(
        *cols(
            *_KEY_COLUMNS,
            n_words="bigint(size(words))",
            word_chars="bigint(length(array_join(words, '')))",
            n_symbols="bigint(regexp_count(text, '[#*$%&|<>]'))",
            n_dup_lines="bigint(size(lines) - size(array_distinct(lines)))",
        )
    )


def _apply_quality_rules(
    docs: DataFrame, log_ratios: Sequence[int], min_log_ratio: float
) -> DataFrame:
    """Compute metrics and rule results. Words are aggregated map-side, so only a few numbers per text are shuffled."""
    keyed_docs = with_columns_evaluated_once(
        select_clean_text(docs), text_hash="xxhash64(text)"
    )
    metrics = _compute_text_statistics(keyed_docs)
    for metric_df in (
        _count_repeated_words(keyed_docs),
        _compute_mean_log_ratios(keyed_docs, log_ratios),
    ):
        metrics = lookup_join(metrics, metric_df, _KEY_COLUMNS, nulls_match=True)
    base_failed_expr = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words"
    result_columns = cols(
        base_failed=base_failed_expr,
        kept=f"NOT base_failed AND log_ratio >= {literal(min_log_ratio)}",
    )
    metrics = metrics.fillna(0, ["n_repeat_words", "log_ratio"])
    return metrics.select(*cols("* EXCEPT (log_ratio)"), *result_columns, "log_ratio")


def evaluate_quality(
    docs: DataFrame, log_ratios: Sequence[int], min_log_ratio: float = MIN_LOG_RATIO
) -> DataFrame:
    """Return `doc_id`, text statistics, `base_failed`, `kept` and the mean `log_ratio` per n-gram for each row.

    Words are split on ASCII whitespace. A text fails the base rules if it has fewer than 50 words or over half of
    them are in repeated trigrams. It is kept if it passes the base rules and `log_ratio` >= `min_log_ratio`. Null and
    empty texts have all-zero statistics and fail. Long texts are never truncated. Duplicate rows and null ids are
    evaluated like any other row. Extra columns are ignored regardless of name, and empty input returns no rows.
    """
    return _apply_quality_rules(docs, log_ratios, min_log_ratio).drop("text_hash")


def drop_low_quality(
    docs: DataFrame, log_ratios: Sequence[int], min_log_ratio: float = MIN_LOG_RATIO
) -> DataFrame:
    """Return the rows that `evaluate_quality` marks as kept, with all their original columns."""
    rejected_keys = stage(
        _apply_quality_rules(docs, log_ratios, min_log_ratio)
        .filter("NOT kept")
        .select(*_KEY_COLUMNS)
    )
    keyed_rows = wrap_rows_in_struct(
        docs, doc_id="bigint(doc_id)", text_hash=f"xxhash64({CLEAN_TEXT_EXPR})"
    )
    return bloom_anti_join(keyed_rows, rejected_keys, _KEY_COLUMNS).select("row.*")


def sample_trusted_documents(
    docs: DataFrame, labels: DataFrame, max_ids: int = TRUSTED_SAMPLE_SIZE
) -> DataFrame:
    """Return the documents for a sample of up to `max_ids` ids labelled with quality 1."""
    return sample_labelled_documents(
        docs, labels.filter("quality = 1").selectExpr("doc_id", "1 AS label"), max_ids
    ).select("row.*")


def document_quality_verdicts(
    spark: SparkSession,
    data_dir: str,
    *,
    min_log_ratio: float = MIN_LOG_RATIO,
    trusted_sample: int = TRUSTED_SAMPLE_SIZE,
) -> DataFrame:
    """Evaluate every document on length, repetition and similarity to the documents labelled as high quality."""
    docs = read_table(spark, data_dir, "documents")
    trusted_docs = sample_trusted_documents(
        docs, read_table(spark, data_dir, "labels"), trusted_sample
    )
    return evaluate_quality(docs, fit_log_ratios(docs, trusted_docs), min_log_ratio)


# DuckDB reference implementation of the statistics and base rules, which the tests compare against.
TEXT_STATISTICS_SQL = r"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS phrase
    FROM placed WINDOW w AS (PARTITION BY doc_id ORDER BY place)
), repeated AS (
    SELECT doc_id, place FROM windows WHERE phrase IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS n FROM repeated, range(3) AS steps(step) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)
"""
