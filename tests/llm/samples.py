"""Synthetic text data and shared helpers for the tests."""

from __future__ import annotations

import random
from collections import Counter
from itertools import accumulate, product

import duckdb
import pyarrow as pa
from hypothesis import strategies as st

CLASHING_COLUMNS = (
    "row key words tokens label fingerprint component component_id n_tokens digest start ids kept score slots found "
    "payload content first place body piece_ids contaminated spans"
).split()

_SYLLABLES = "ba de fi go ku la me ni po ru sa te vi wo zu tré ñon".split()
VOCABULARY = [
    "".join(parts)
    for length in (1, 2, 3)
    for parts in product(_SYLLABLES, repeat=length)
]
_ZIPF_CUM_WEIGHTS = list(accumulate(1 / (rank + 3) for rank in range(len(VOCABULARY))))


def generate_text(seed: int, n_words: int) -> str:
    """Generate text with Zipf-distributed word frequencies, as in natural language."""
    return " ".join(
        random.Random(seed).choices(
            VOCABULARY, cum_weights=_ZIPF_CUM_WEIGHTS, k=n_words
        )
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\v\f\r ",
    "one",
    "Two  WORDS",
    "  leading and trailing  \n",
    "ÉCOLE École e\u0301cole İstanbul ΟΔΟΣ",
    "no\u00a0break\u2003wide\u0085next\x1cfile\x00nul",
    "語彙 😀👍🏽 \U0010ffff",
    "it's 12345 <|endoftext|>x<|startoftext|> <s></s> \\ $1 %s",
    "same line\nsame line\n\n \nsame line\r\n",
]
# Covers null, empty and very long texts, a duplicate row, a duplicate ID, and null IDs.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (100, generate_text(100, 120_000)),
    (101, "x" * 40_000),
    (102, generate_text(102, 80)),
    (102, generate_text(102, 80)),
    (103, generate_text(103, 80)),
    (103, generate_text(104, 80)),
    (None, generate_text(105, 80)),
    (None, None),
]

_FRAGMENTS = [*"ab e'sT7.,<|>-\n\t\u0301\u0338\u1100\u1161\u11a8İΣé語😀▁\u00a0"]
_FRAGMENTS += ["  ", "tion", "'re", "<|endoftext|>", "ab" * 40]
edge_case_text_strategy = st.lists(
    st.sampled_from(_FRAGMENTS) | st.characters(codec="utf-8"), max_size=60
).map("".join)


def generate_edge_case_text(seed: int, n_fragments: int) -> str:
    return "".join(random.Random(seed).choices(_FRAGMENTS, k=n_fragments))


def collect_row_counts(df, *columns: str) -> Counter:
    """Collect rows into a Counter for order-independent comparison, converting lists to tuples."""
    rows = (df.select(*columns) if columns else df).collect()
    return Counter(
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in rows
    )


def run_sql(statement: str, **tables: pa.Table) -> Counter:
    with duckdb.connect() as connection:
        for name, table in tables.items():
            connection.register(name, table)
        return Counter(connection.sql(statement).fetchall())
