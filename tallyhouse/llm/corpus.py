"""Text corpus tables and the conventions shared by all operators.

Operators read only the columns they reference, so extra columns can have any name. Filters return the input columns
unchanged. Null text is treated as an empty string.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr, xxhash64

from tallyhouse.functions.expressions import cols, is_true
from tallyhouse.operators.joins import semi_join, lookup_join, union_by_name
from tallyhouse.sources.scratch import stage

CLEAN_TEXT_EXPR = "coalesce(make_valid_utf8(text), '')"
# Includes a hash of the text to distinguish rows with a null or duplicate doc_id.
ROW_KEY_EXPR = f"concat_ws(':', doc_id, xxhash64({CLEAN_TEXT_EXPR}))"
BLOOM_FILTER_WORDS = 1 << 21


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table: `documents`, `labels`, `benchmark`, `pages` or `conversations`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def select_clean_text(docs_df: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, with the text coerced to non-null, valid UTF-8."""
    return docs_df.select(*cols(doc_id="bigint(doc_id)", text=CLEAN_TEXT_EXPR))


def wrap_rows_in_struct(docs_df: DataFrame, **columns: str) -> DataFrame:
    """Nest each row in a `row` struct so that the added `columns` cannot collide with input column names."""
    return docs_df.select(*cols(row="struct(*)", **columns))


def bloom_anti_join(
    df: DataFrame,
    keys: DataFrame,
    on: Sequence[str],
    bloom_words: int = BLOOM_FILTER_WORDS,
) -> DataFrame:
    """Perform an exact, null-safe anti join against `keys` without shuffling most of the retained rows.

    `keys` grows with the corpus, so only a Bloom filter of it is broadcast, with at most `bloom_words` 64-bit words.
    Rows that the filter rules out skip the shuffle, and possible matches are joined to `keys`. At the default size,
    the false positive rate is about 10% or less for up to 25 million keys and increases beyond that.
    """
    hash_expr = f"xxhash64({', '.join(on)})"
    word_index = f"pmod(shiftright({hash_expr}, 18), {bloom_words})"
    bit_mask = (
        "("
        + " | ".join(
            f"shiftleft(1L, int(shiftright({hash_expr}, {shift}) & 63))"
            for shift in (0, 6, 12)
        )
        + ")"
    )
    bloom_df = stage(
        keys.groupBy(*cols(_word=word_index)).agg(*cols(_bits=f"bit_or({bit_mask})"))
    )
    probed_df = df.join(broadcast(bloom_df), expr(f"{word_index} = _word"), "left")
    might_contain = is_true(f"_bits & {bit_mask} = {bit_mask}")
    false_positives_df = lookup_join(
        probed_df.filter(might_contain),
        keys.select(*on),
        on,
        "left_anti",
        nulls_match=True,
    )
    return union_by_name(
        probed_df.filter(f"NOT {might_contain}"), false_positives_df
    ).select(*df.columns)


def sample_labelled_documents(
    docs_df: DataFrame, labels_df: DataFrame, max_ids: int
) -> DataFrame:
    """Return the documents for up to `max_ids` labelled ids, each as a `row` struct with its `label`.

    The ids with the lowest hashes are selected, so the sample is deterministic and small enough to broadcast.
    Null ids and labels are skipped. If an id has several labels, the lowest is used.
    """
    deduped_labels_df = (
        labels_df.filter("doc_id IS NOT NULL AND label IS NOT NULL")
        .groupBy("doc_id")
        .agg(*cols(label="min(label)"))
    )
    sample_df = (
        semi_join(deduped_labels_df, docs_df, "doc_id")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_ids)
    )
    return (
        wrap_rows_in_struct(docs_df, doc_id="doc_id")
        .join(broadcast(sample_df), "doc_id")
        .drop("doc_id")
    )
