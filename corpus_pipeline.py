"""Convert raw documents to training token ids: filter, deduplicate, decontaminate, pseudonymise and encode.

Each stage consumes the full output of the previous one. All but the last preserve the input columns. See each stage's
operator for how it handles nulls, empty and very long texts, duplicate rows and an empty table.
Additional columns may have any name.
"""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm.corpus import read_table
from tallyhouse.llm.decontamination import drop_contaminated
from tallyhouse.llm.pieces import encode_pieces
from tallyhouse.llm.pseudonyms import resolve_secret_key, pseudonymise
from tallyhouse.llm.quality_rules import (
    drop_low_quality,
    fit_log_ratios,
    sample_trusted_documents,
)
from tallyhouse.llm.simhash import drop_near_duplicates
from tallyhouse.sources.scratch import stage, staged


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, short, repetitive, or dissimilar to the documents labelled as good."""
    trusted_docs = sample_trusted_documents(docs, read_table(spark, sf_dir, "labels"))
    return drop_low_quality(docs, fit_log_ratios(docs, trusted_docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate repeated rows, exact duplicates and near-duplicates, keeping the lowest doc_id in each group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts never match."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with pseudonyms. No rows are dropped."""
    return pseudonymise(docs, resolve_secret_key(docs))


def encode_for_training(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as SentencePiece token ids. A null or empty text produces no tokens."""
    return encode_pieces(docs)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("pii_pseudonyms", replace_personal_data),
    ("sentencepiece", encode_for_training),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on the documents.

    Each stage's output is materialised as Parquet in the shared directory, and deleted once the next one is written.
    """
    docs = read_table(spark, sf_dir, "documents")
    with ExitStack() as cleanup_stack:
        for _, stage_fn in STAGES[:-1]:
            with cleanup_stack.pop_all():
                docs = cleanup_stack.enter_context(
                    staged(stage_fn(spark, docs, sf_dir))
                )
        return stage(STAGES[-1][1](spark, docs, sf_dir))
