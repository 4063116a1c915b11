"""Pattern and prefix joins. Both are equi-joins, so each text is compared only with a few candidate rules."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType

from tallyhouse.functions.expressions import cols, literal
from tallyhouse.sources.scratch import stage

from .joins import lookup_join
from .nested import with_columns_evaluated_once
from .picking import first_per_key

# Up to this many rules, evaluating them inline on every row is faster than a join.
MAX_INLINE_RULES = 32
NGRAM_BYTES = 4
# Longer prefixes are truncated to this length to form the join key.
PREFIX_KEY_LENGTH = 16


def _add_boundary_markers(text: str) -> str:
    """Add start and end markers, so that a pattern's literal prefix or suffix produces anchored n-grams."""
    return f"concat(chr(2), {text}, chr(3))"


def _ngram_hashes_expr(text: str, width: str) -> str:
    """Build an expression that hashes each n-gram of `width` bytes in a binary value."""
    hashes = f"transform(sequence(1, length({text}) - {width} + 1), at -> xxhash64(substr({text}, at, {width})))"
    return f"IF(length({text}) >= {width}, {hashes}, array())"


def _build_pattern_index(rules: DataFrame, literal_segments: str) -> DataFrame:
    """Index each distinct `pattern` by the n-gram of its literal text that occurs in the fewest other patterns."""
    segments = (
        rules.select("pattern")
        .distinct()
        .select(*cols("*", runs=f"CAST({literal_segments} AS ARRAY<BINARY>)"))
    )
    with_width = segments.select(
        *cols(
            "*",
            width=f"least(array_max(transform(runs, run -> length(run))), {NGRAM_BYTES})",
        )
    )
    ngrams_expr = f"array_distinct(flatten(transform(runs, run -> {_ngram_hashes_expr('run', 'width')})))"
    ngrams = with_width.select(
        *cols("pattern", "width", _gram=f"explode({ngrams_expr})")
    )
    with_frequency = lookup_join(
        ngrams, ngrams.groupBy("_gram").count(), "_gram", "inner"
    )
    return first_per_key(with_frequency, ["pattern"], ["count", "_gram"]).drop("count")


def _explode_probe_ngrams(
    texts: DataFrame, text: str, widths: Sequence[int]
) -> DataFrame:
    """Explode texts into n-grams (`_gram`) of the given widths, keyed by `_hash` to avoid copying the text per n-gram."""
    encoded = with_columns_evaluated_once(
        texts,
        _hash=f"xxhash64({text})",
        _bytes=f"binary({_add_boundary_markers(text)})",
    )
    positions = encoded.select(
        *cols("_hash", "_bytes", at="explode(sequence(1, length(_bytes)))")
    )
    ngram_hashes = ", ".join(
        f"xxhash64(substr(_bytes, at, {width}))" for width in widths
    )
    return positions.select(*cols("_hash", _gram=f"explode(array({ngram_hashes}))"))


def find_pattern_candidates(
    texts: DataFrame, rules: DataFrame, text: str, substrings: bool = False
) -> DataFrame:
    """Return one row per text and `pattern` whose indexed n-gram it contains. There are no false negatives.

    The index is materialised first so that the planner knows its size. A small index is then broadcast, and for a
    large one only pairs of hashes are shuffled. Short n-grams are probed only if some pattern needs them.
    """
    literal_segments = (
        "array(IF(pattern = '', chr(2), pattern))"
        if substrings
        else f"split({_add_boundary_markers('pattern')}, '[%_]')"
    )
    index = stage(_build_pattern_index(rules, literal_segments))
    widths = sorted(
        width for (width,) in index.select("width").distinct().take(NGRAM_BYTES)
    )
    candidates = lookup_join(
        _explode_probe_ngrams(texts, text, widths or [NGRAM_BYTES]),
        index,
        "_gram",
        "inner",
    )
    return lookup_join(
        texts,
        candidates.select("_hash", "pattern").distinct(),
        {f"xxhash64({text})": "_hash"},
        "inner",
    )


def find_pattern_matches(
    texts: DataFrame, rules: DataFrame, text: str, substrings: bool = False
) -> DataFrame:
    """Return one row per text and rule whose `pattern` matches the entire text.

    `%` matches any sequence of characters, `_` matches a single character, and backslashes are literal. With
    `substrings`, a pattern is a literal substring that may occur anywhere in the text. Nulls match nothing.
    """
    is_match = (
        f"contains({text}, pattern)"
        if substrings
        else rf"{text} LIKE replace(pattern, '\\', '\\\\')"
    )
    return lookup_join(
        find_pattern_candidates(texts, rules, text, substrings).filter(is_match),
        rules,
        "pattern",
        "inner",
    )


def pattern_join(
    df: DataFrame,
    rules: DataFrame,
    text: str,
    order: Sequence[str],
    substrings: bool = False,
) -> DataFrame:
    """Left join each row to the first rule in `order` that matches `text`, or any of its elements if it is an array.

    Each distinct value is matched once, regardless of how many rows contain it.
    """
    distinct_values = df.select(*cols(_subject=text)).distinct()
    is_array = isinstance(distinct_values.schema[0].dataType, ArrayType)
    texts = distinct_values.select(
        *cols("*", _text="explode(_subject)" if is_array else "_subject")
    )
    first_matches = first_per_key(
        find_pattern_matches(texts, rules, "_text", substrings), ["_subject"], order
    )
    return lookup_join(df, first_matches.drop("_text"), {text: "_subject"})


def explode_prefixes(
    codes: DataFrame,
    code: str,
    output_col: str = "prefix",
    max_length: int | None = None,
) -> DataFrame:
    """Return one row per prefix of each code, from empty up to the full code or `max_length`. Null codes are dropped."""
    lengths = f"IF({code} IS NULL, NULL, sequence(0, least(length({code}), {literal(max_length)})))"
    with_length = codes.select(*cols("*", _length=f"explode({lengths})"))
    return with_length.select(
        *cols("* EXCEPT (_length)", **{output_col: f"left({code}, _length)"})
    )


def find_prefix_matches(codes: DataFrame, rules: DataFrame, code: str) -> DataFrame:
    """Return one row per code and rule whose `prefix` it starts with.

    An empty prefix matches every code, and nulls match nothing.
    """
    keyed_rules = rules.select(*cols("*", _start=f"left(prefix, {PREFIX_KEY_LENGTH})"))
    candidates = lookup_join(
        explode_prefixes(codes, code, "_start", PREFIX_KEY_LENGTH),
        keyed_rules,
        "_start",
        "inner",
    )
    return candidates.filter(f"startswith({code}, prefix)").drop("_start")


def prefix_join(
    df: DataFrame, rules: DataFrame, code: str, tie_breakers: Sequence[str] = ()
) -> DataFrame:
    """Left join each row to the rule with the longest `prefix` that matches its code."""
    matches = find_prefix_matches(
        df.select(*cols(_code=code)).distinct(), rules, "_code"
    )
    return lookup_join(
        df,
        first_per_key(matches, ["_code"], ["length(prefix) DESC", *tie_breakers]),
        {code: "_code"},
    )
