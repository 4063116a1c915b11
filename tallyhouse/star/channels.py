"""Sales channels. A specific source maps to one channel; a generic one, like the shop counter, to one per branch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.expressions import (
    array_of,
    case_when,
    cols,
    first_label,
    is_true,
    literal,
    map_lookup,
    is_in,
)
from tallyhouse.functions.text import NULL_STRING, UNKNOWN, surrogate_key
from tallyhouse.model.lake import Lake
from tallyhouse.model.orders import is_sales_format_expr
from tallyhouse.operators.matching import MAX_INLINE_RULES, pattern_join
from tallyhouse.operators.nested import with_columns_evaluated_once
from tallyhouse.sources.constants import create_names_df, create_small_df
from tallyhouse.sources.settings import Settings
from tallyhouse.sources.tables import Warehouse

CATEGORY_FORMATS = {
    "Online-Ecommerce": ("Marketplace", "Social", "Web"),
    "Offline": ("Retail", "B2B", "Direct"),
}
MARKETPLACE_FORMATS = ("Marketplace", "CrossBorder")
UNKNOWN_LOCATION = "Unknown Location"


def _is_generic_source(settings: Settings) -> str:
    return is_in(
        "channel_source",
        (code for code, source in settings.sources.items() if source.per_branch),
    )


def _channel_columns(settings: Settings) -> dict[str, str]:
    """Return SQL expressions for the channel attributes derived from `channel_source` and `channel_branch`."""
    source_name = map_lookup(
        "channel_source",
        {code: source.source_name for code, source in settings.sources.items()},
    )
    location = f"coalesce({map_lookup('channel_branch', settings.branch_names)}, '{UNKNOWN_LOCATION}')"
    name_cases = [
        ("channel_source IS NULL", literal(UNKNOWN)),
        (_is_generic_source(settings), f"{source_name} || ' - ' || {location}"),
    ]
    channel_format = map_lookup("channel_source", settings.channel_formats)
    category_conditions = {
        category: is_in(channel_format, formats)
        for category, formats in CATEGORY_FORMATS.items()
    }
    return {
        "channel_key": surrogate_key("channel_source", "channel_branch"),
        "channel_name": case_when(name_cases, source_name),
        "channel_category": first_label(category_conditions, "Internal"),
        "is_sales_channel": is_sales_format_expr(channel_format),
        "is_marketplace": is_true(is_in(channel_format, MARKETPLACE_FORMATS)),
    }


def build_channel_dimension(settings: Settings) -> DataFrame:
    """Build one row per channel, including an unknown-branch row per generic source and an unknown-source row."""
    all_branches = array_of(map(literal, [*settings.branch_names, None]), "STRING")
    sources = create_names_df(
        settings.spark, "channel_source", [*settings.sources, None]
    )
    source_branches = f"IF({_is_generic_source(settings)}, {all_branches}, NULL)"
    channels = sources.selectExpr(
        "*", f"explode_outer({source_branches}) AS channel_branch"
    )
    return channels.select(
        *cols(source_code="channel_source", branch_code="channel_branch"),
        *cols(
            channel_format=map_lookup("channel_source", settings.channel_formats),
            **_channel_columns(settings),
        ),
    )


def _with_channel_source(orders: DataFrame, settings: Settings) -> DataFrame:
    """Add `channel_source`: the first source whose tag is a substring of an order tag, else `source_code` if configured."""
    source_tags = {
        code: source.mapping_tag
        for code, source in settings.sources.items()
        if source.mapping_tag is not None
    }
    fallback_source = case_when(
        [(is_in("source_code", settings.sources), "source_code")], NULL_STRING
    )
    if len(source_tags) <= MAX_INLINE_RULES:
        tag_cases = (
            (f"exists(tags, tag -> contains(tag, {literal(tag)}))", literal(code))
            for code, tag in source_tags.items()
        )
        return with_columns_evaluated_once(
            orders, channel_source=case_when(tag_cases, fallback_source)
        )
    rows = (
        {"rule_no": rule_no, "pattern": source_tags[code], "_tagged": code}
        for rule_no, code in enumerate(source_tags)
    )
    rules = create_small_df(
        settings.spark, rows, "rule_no INT, pattern STRING, _tagged STRING"
    )
    joined = pattern_join(orders, rules, "tags", ["rule_no"], substrings=True)
    return joined.select(
        *cols(*orders.columns, channel_source=f"coalesce(_tagged, {fallback_source})")
    )


def with_channel(orders: DataFrame, settings: Settings) -> DataFrame:
    """Add channel columns to each order. Order tags distinguish shops that share a marketplace account."""
    branch = f"IF({_is_generic_source(settings)} AND {is_in('branch_code', settings.branch_names)}, branch_code, NULL)"
    return _with_channel_source(orders, settings).select(
        *cols("*", channel_branch=branch, **_channel_columns(settings))
    )


def order_channel_assignment(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Assign each order to exactly one sales channel, and write the channel dimension."""
    lake = Lake(spark, data_dir)
    Warehouse(spark, out_dir).publish(
        "dim_channels", build_channel_dimension(lake.settings)
    )
    return with_channel(lake.orders, lake.settings).select(
        *cols("order_id", source_code=f"coalesce(channel_source, '{UNKNOWN}')"),
        "channel_name",
        "channel_category",
        "is_sales_channel",
        "is_marketplace",
    )
