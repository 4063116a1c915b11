"""Look up customers and orders from free-text search terms entered by staff."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, expr, lower

from tallyhouse.functions.expressions import (
    array_of,
    cols,
    non_null_elements,
    literal,
    map_lookup,
    named_struct,
)
from tallyhouse.functions.text import trim_to_null
from tallyhouse.model.lake import Lake
from tallyhouse.operators.joins import lookup_join, union_by_name, anti_join
from tallyhouse.operators.picking import first_per_key
from tallyhouse.sources.scratch import stage
from tallyhouse.sources.tables import Warehouse

from .survivors import SurvivorResolver

MATCH_KINDS = ("order_code", "order_id", "tracking_code")
_DIGITS = "nullif(regexp_replace({}, '[^0-9]', ''), '')"
# Match types in priority order, each with its join key expressions: (search term side, customer side).
CUSTOMER_MATCH_KEYS = {
    "id": ("term", "string(customer_id)"),
    "code": ("upper(term)", "upper(customer_code)"),
    "phone": (_DIGITS.format("term"), _DIGITS.format("phone")),
    "email": ("lower(term)", "normal_email"),
}


def _decompose_accents(text: Column) -> Column:
    """Split accented letters into base letters and combining marks (Unicode NFD), which Spark has no built-in for."""

    @arrow_udf("string")
    def decompose(values: pa.Array) -> pa.Array:
        return pc.utf8_normalize(values, form="NFD")

    return decompose(text)


def _with_words(df: DataFrame, text_col: str) -> DataFrame:
    """Tokenize a text column into distinct `words`, lowercased and with accents removed."""
    words = r"array_remove(array_distinct(split(regexp_replace(words, r'\p{M}', ''), r'[^\p{L}\p{N}]+')), '')"
    return df.withColumn("words", _decompose_accents(lower(text_col))).withColumn(
        "words", expr(words)
    )


def build_search_tokens(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Return one row per customer, token type and search token."""
    tokens_by_type = {
        "name": "words",
        "phone": "array(normal_phone)",
        "email": "array(normal_email)",
        "code": "array(lower(trim(customer_code)))",
    }
    token_structs = ", ".join(
        named_struct(token_type=literal(name), tokens=tokens)
        for name, tokens in tokens_by_type.items()
    )
    customer_tokens = (
        _with_words(customers, "full_name")
        .selectExpr("customer_id", f"inline(array({token_structs}))")
        .selectExpr("customer_id", "token_type", "explode(tokens) AS token")
    )
    order_tokens = orders.select(
        *cols("customer_id", token_type="'order'", token="lower(trim(order_code))")
    ).distinct()
    return union_by_name(
        customer_tokens,
        lookup_join(
            order_tokens, customers.select("customer_id"), "customer_id", "left_semi"
        ),
    ).filter("token <> ''")


def find_customers(terms: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the customers matching each distinct `term`, with the best match type and the number of `candidates`.

    Only whole values match. Phones are compared by their raw digits, so a masked number can match too.
    """

    def explode_match_keys(df: DataFrame, side: int, *keep_cols: str) -> DataFrame:
        key_exprs = ", ".join(pair[side] for pair in CUSTOMER_MATCH_KEYS.values())
        return df.selectExpr(
            *keep_cols, f"posexplode(array({key_exprs})) AS (way, handle)"
        ).filter("handle IS NOT NULL")

    term_keys = explode_match_keys(terms.select("term").distinct(), 0, "term")
    hits = lookup_join(
        explode_match_keys(customers, 1, "customer_id", "full_name"),
        term_keys,
        ["way", "handle"],
        "inner",
    )
    matches = stage(
        hits.groupBy("term", "customer_id", "full_name").agg(*cols(way="min(way)"))
    )
    with_counts = lookup_join(
        matches, matches.groupBy("term").agg(*cols(candidates="count(*)")), "term"
    )
    matched_by = map_lookup("way", dict(enumerate(CUSTOMER_MATCH_KEYS)))
    return with_counts.select(
        *cols("term", "customer_id", matched_by=matched_by), "full_name", "candidates"
    )


def look_up_terms(raw_terms: DataFrame, lake: Lake, warehouse: Warehouse) -> DataFrame:
    """Trim and deduplicate the `term` column, write the matches and the unmatched terms, and return the matches."""
    terms = stage(
        raw_terms.select(*cols(term=trim_to_null("string(term)"))).dropna().distinct()
    )
    matches = warehouse.publish(
        "customer_term_matches", find_customers(terms, lake.customers)
    )
    warehouse.publish("customer_terms_unmatched", anti_join(terms, matches, "term"))
    return matches


def customer_term_lookup(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    terms: str | None = None,
) -> DataFrame:
    """Look up customers in bulk by id, code, phone or email, using the `term` column of a Parquet table.

    The table defaults to `search_terms.parquet` in `data_dir`.
    """
    raw_terms = spark.read.parquet(terms or f"{data_dir}/search_terms.parquet")
    return look_up_terms(raw_terms, Lake(spark, data_dir), Warehouse(spark, out_dir))


def rebuild_search(lake: Lake, warehouse: Warehouse) -> DataFrame:
    """Atomically overwrite the search tokens and return them.

    A surviving customer inherits all tokens except names from the customers merged into it.
    """
    tokens = build_search_tokens(lake.customers, lake.orders).selectExpr(
        "*", "customer_id AS member_id"
    )
    resolved_tokens = (
        SurvivorResolver(warehouse)
        .resolve(tokens)
        .filter("token_type <> 'name' OR member_id = customer_id")
    )
    return warehouse.publish(
        "customer_search_tokens", resolved_tokens.drop("member_id").distinct()
    )


def customer_search_tokens(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the search index of customers by name, phone, email, customer code and order code."""
    return rebuild_search(Lake(spark, data_dir), Warehouse(spark, out_dir))


def resolve_order_references(
    df: DataFrame, reference_col: str, orders: DataFrame
) -> DataFrame:
    """Add `matched_by`, the number of `candidates` and the lowest `order_id` for the highest-priority match kind."""
    order_keys = (
        named_struct(kind="0", handle="upper(order_code)"),
        named_struct(kind="1", handle="string(order_id)"),
    )
    tracking_keys = f"transform({non_null_elements('shipments.tracking_code')}, code -> {named_struct(kind='2', handle='upper(code)')})"
    match_keys = f"array_union({array_of(order_keys, 'STRUCT<kind: INT, handle: STRING>')}, {tracking_keys})"
    references = df.select(*cols(handle=f"upper(trim({reference_col}))")).distinct()
    matches = lookup_join(
        orders.selectExpr("order_id", f"inline({match_keys})"),
        references,
        "handle",
        "left_semi",
    )
    matches_by_kind = matches.groupBy("handle", "kind").agg(
        *cols(found="count(*)", order_id="min(order_id)")
    )
    resolved = lookup_join(
        df,
        first_per_key(matches_by_kind, ["handle"], ["kind"]),
        {f"upper(trim({reference_col}))": "handle"},
    )
    matched_by = f"coalesce({map_lookup('kind', dict(enumerate(MATCH_KINDS)))}, 'none')"
    return resolved.select(
        *cols(*df.columns, matched_by=matched_by, candidates="coalesce(found, 0)"),
        "order_id",
    )


def order_reference_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each CRM activity's order reference by order code, order id or tracking code."""
    lake = Lake(spark, data_dir)
    references = (
        lake.crm("activity")
        .filter(f"{trim_to_null('order_ref')} IS NOT NULL")
        .select("item_id", "order_ref")
    )
    return resolve_order_references(references, "order_ref", lake.orders).drop(
        "order_ref"
    )
