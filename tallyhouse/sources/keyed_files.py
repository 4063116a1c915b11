"""Data skipping: find the Parquet files that contain given keys without scanning the others.

Rows are written with a key hash column, for which Parquet stores a Bloom filter per row group. A small batch inlines
its hashes in an IN predicate, so row groups that contain none of them are skipped. A large batch would match every
Bloom filter, so it is semi-joined to a key-only scan instead. Both paths also filter on the batch's ID or time range,
so row groups outside that range are pruned without reading their Bloom filters.
"""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64
from pyspark.sql.types import StructType

from tallyhouse.functions.expressions import cols, is_in, over
from tallyhouse.operators.joins import semi_join, union_by_name, filter_by_key_range

KEY_HASH = "_key_hash"
MAX_INLINE_HASHES = 10_000
# At this false positive rate, the largest inlined batch needlessly reads 10% of row groups. Filter size is adaptive.
BLOOM_FILTER_OPTIONS = {
    f"parquet.bloom.filter.enabled#{KEY_HASH}": True,
    f"parquet.bloom.filter.fpp#{KEY_HASH}": 0.1 / MAX_INLINE_HASHES,
    f"parquet.bloom.filter.candidates.number#{KEY_HASH}": 12,
    f"parquet.enable.dictionary#{KEY_HASH}": False,
    "parquet.bloom.filter.adaptive.enabled": True,
    "parquet.bloom.filter.max.bytes": 4 << 20,
}
# Key types that tend to increase over time, mapped to the SQL functions that convert them to and from an integer.
_INTEGER_CONVERSIONS = {
    "int": ("int", "int"),
    "bigint": ("bigint", "bigint"),
    "date": ("unix_date", "date_from_unix_date"),
    "timestamp": ("unix_micros", "timestamp_micros"),
}


def key_hash(keys: Sequence[str], schema: StructType) -> str:
    """Return a SQL expression that hashes the key columns after casting them to the table's types."""
    return f"xxhash64({', '.join(f'try_cast({key} AS {schema[key].dataType.simpleString()})' for key in keys)})"


def repartition_by_key_range(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Range-partition by the keys and sort within each partition.

    IDs created together tend to be updated together, so a batch of recent IDs touches few files regardless of table
    size. A hash of the scalar columns breaks ties, which spreads a skewed key over several partitions. Sampling the
    range bounds runs the input's last stage twice, so the output of a stateful stream must be staged first.
    """
    scalar_cols = (
        f"`{name}`"
        for name, dtype in df.dtypes
        if "<" not in dtype and dtype != "variant"
    )
    return df.repartitionByRange(
        *keys, xxhash64(*keys, *scalar_cols)
    ).sortWithinPartitions(*keys)


def filter_by_key_hashes(
    stored_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], most_named: int
) -> DataFrame:
    """Return the stored rows whose key hash matches a key in `lookup_df`, inlining up to `most_named` hashes."""
    first_key = keys[0]
    key_type = stored_df.schema[keys[0]].dataType.simpleString()
    to_int, from_int = _INTEGER_CONVERSIONS.get(key_type, (None, None))
    hashes_df = lookup_df.select(
        *cols(
            **{
                KEY_HASH: key_hash(keys, stored_df.schema),
                first_key: f"try_cast({first_key} AS {key_type})",
            }
        )
    )
    int_keys_df = hashes_df.selectExpr(
        KEY_HASH, f"{to_int}({first_key})" if to_int else "bigint(NULL)"
    )
    hash_rows = int_keys_df.distinct().take(most_named + 1)
    if len(hash_rows) > most_named:
        return semi_join(
            filter_by_key_range(stored_df, hashes_df, first_key), hashes_df, KEY_HASH
        )
    key_values = {value for _, value in hash_rows}
    if key_values and None not in key_values:
        stored_df = stored_df.filter(
            f"{first_key} BETWEEN {from_int}({min(key_values)}) AND {from_int}({max(key_values)})"
        )
    return stored_df.filter(is_in(KEY_HASH, (row[0] for row in hash_rows)))


def find_files_with_keys(
    stored_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    most_named: int = MAX_INLINE_HASHES,
) -> list[str]:
    """Return the paths of the files in a Parquet scan that contain a key from `lookup_df`. Matching is null-safe."""
    matched_df = filter_by_key_hashes(
        stored_df.select(*keys, KEY_HASH, "_metadata.file_path"),
        lookup_df,
        keys,
        most_named,
    )
    return [
        unquote(file_path)
        for (file_path,) in matched_df.select("file_path").distinct().collect()
    ]


def find_conflicting_files(
    stored_df: DataFrame,
    incoming_df: DataFrame,
    keys: Sequence[str],
    group_cols: Sequence[str],
    order: Sequence[str],
) -> dict[str, bool]:
    """Map the path of each file containing an incoming key to whether an incoming row supersedes any of its rows.

    Rows conflict if they match on `keys` and `group_cols`. The first row by `order` is kept, and ties favor the stored
    row. Only the columns needed for this ranking are read.
    """
    matched_df = filter_by_key_hashes(
        stored_df.select(*cols("*", _file="_metadata.file_path")),
        incoming_df,
        keys,
        MAX_INLINE_HASHES,
    )
    rank_expr = f"row_number() {over([*keys, *group_cols], [*order, '_file'])}"
    ranked_df = (
        union_by_name(matched_df, incoming_df)
        .select(*cols("_file", _place=rank_expr))
        .filter("_file IS NOT NULL")
    )
    file_status_df = ranked_df.groupBy("_file").agg(*cols("max(_place) > 1"))
    return {
        unquote(file_path): has_superseded_rows
        for file_path, has_superseded_rows in file_status_df.collect()
    }
