from __future__ import annotations

from collections import Counter

import pytest

from tallyhouse.llm.corpus import BLOOM_FILTER_WORDS, bloom_anti_join

from .samples import collect_row_counts


def count_shuffled_rows(plan) -> int:
    child_rows = sum(
        count_shuffled_rows(plan.children().apply(i))
        for i in range(plan.children().size())
    )
    return child_rows + (
        plan.metrics().apply("shuffleRecordsWritten").value()
        if plan.nodeName() == "Exchange"
        else 0
    )


@pytest.mark.parametrize(
    ("sieve_words", "most_shuffled"),
    [(1, 11_000), (200, 2200), (BLOOM_FILTER_WORDS, 2000)],
)
def test_bloom_anti_join_is_exact_and_shuffles_only_filter_matches(
    spark, configure, sieve_words, most_shuffled
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    input_df, keys_df = (
        spark.range(0, 10_000, step).selectExpr("nullif(id, 0) AS key", "id")
        for step in (1, 10)
    )
    result_df = bloom_anti_join(input_df, keys_df, ["key"], sieve_words)
    assert collect_row_counts(result_df) == Counter(
        (n, n) for n in range(10_000) if n % 10
    )
    assert (
        2000
        <= count_shuffled_rows(result_df._jdf.queryExecution().executedPlan())
        <= most_shuffled
    )
