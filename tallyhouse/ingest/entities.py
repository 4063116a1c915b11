"""Build typed current-state tables from JSON envelopes for returns, purchasing, stock adjustments and advertising."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.arithmetic import MONEY_TYPE, ratio
from tallyhouse.functions.expressions import all_labels, cols
from tallyhouse.functions.reading import (
    read_date,
    read_instant,
    parse_money,
    read_whole,
)
from tallyhouse.model.entities import (
    DOCUMENT_DATE,
    get_current_entities,
    parse_entity_versions,
)
from tallyhouse.model.versions import LATEST_VERSION_ORDER, VERSION_COLUMNS
from tallyhouse.operators.joins import lookup_join, union_by_name
from tallyhouse.quality.columns import require_columns
from tallyhouse.session import run_concurrently
from tallyhouse.sources.feeds import Feeds
from tallyhouse.sources.tables import Warehouse
from tallyhouse.streaming.progress import consume_feed

DOCUMENT_TYPES = ("order_return", "purchase_order", "stock_adjustment")
DOCUMENT_SCHEMA = f"""
    entity_type STRING, entity_id STRING, status STRING, total_amount {MONEY_TYPE}, total_quantity INT,
    document_date DATE, lost_fields ARRAY<STRING>"""


def parse_documents(entity_log: DataFrame) -> DataFrame:
    """Parse all inventory and financial document versions, listing non-null fields that fail to parse in `lost_fields`."""
    parse_exprs = {
        "created_on": read_instant("created_on"),
        "issued_on": read_instant("issued_on"),
        "total_amount": parse_money("total_amount"),
        "total_quantity": read_whole("total_quantity", "INT"),
    }
    return parse_entity_versions(
        entity_log, DOCUMENT_TYPES, ["status", *parse_exprs]
    ).select(
        *cols(
            *VERSION_COLUMNS,
            "entity_type",
            "entity_id",
            "status",
            total_amount=parse_exprs["total_amount"],
            total_quantity=parse_exprs["total_quantity"],
            document_date=DOCUMENT_DATE,
            lost_fields=all_labels(
                {
                    name: f"{name} IS NOT NULL AND {expr} IS NULL"
                    for name, expr in parse_exprs.items()
                }
            ),
        )
    )


def entity_state_extract(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert new returns, purchase orders and stock adjustments into one current-state table per document type.

    Invalid values become null instead of failing the load, so parse failures are counted per column.
    """
    warehouse = Warehouse(spark, out_dir)
    tables = {
        doc_type: warehouse.table(f"{doc_type}s", keys=["entity_id"])
        for doc_type in DOCUMENT_TYPES
    }

    def merge_documents(doc_type: str, batch: DataFrame) -> None:
        merged = tables[doc_type].merge_first(
            parse_documents(batch.filter(f"entity_type = '{doc_type}'")),
            LATEST_VERSION_ORDER,
        )
        require_columns(merged.drop(*VERSION_COLUMNS), DOCUMENT_SCHEMA, doc_type)

    def merge_batch(batch: DataFrame, _batch_id: int) -> None:
        run_concurrently(
            spark, *(partial(merge_documents, doc_type, batch) for doc_type in tables)
        )

    consume_feed(
        Feeds(spark, data_dir),
        "entity_log",
        merge_batch,
        warehouse.progress_folder("documents"),
    )
    documents = union_by_name(*(table.read() for table in tables.values())).drop(
        *VERSION_COLUMNS
    )
    parse_failures = documents.selectExpr(
        "entity_type", "explode(lost_fields) AS field"
    ).groupBy("entity_type", "field")
    warehouse.publish(
        "document_lost_values", parse_failures.agg(*cols(lost_values="count(*)"))
    )
    return documents


def build_ad_hierarchy(entity_log: DataFrame) -> DataFrame:
    """Return one row per ad with its ad set and campaign. The campaign is null if the ad set is not found."""
    ads = get_current_entities(entity_log, "ad", ["name", "ad_set"])
    ad_sets = get_current_entities(entity_log, "ad_set", ["ad_campaign"])
    return lookup_join(
        ads.selectExpr("entity_id AS ad", "name AS ad_name", "ad_set"),
        ad_sets.selectExpr("entity_id AS ad_set", "ad_campaign"),
        "ad_set",
    )


def advertising_ratios() -> dict[str, str]:
    """Return expressions for click-through rate, cost per click and cost per thousand impressions."""
    return {
        "ctr": ratio("click_count", "impressions"),
        "cpc": ratio("spend", "click_count"),
        "cpm": ratio("1000 * double(spend)", "impressions"),
    }


def parse_insights(entity_log: DataFrame) -> DataFrame:
    """Parse all versions of each ad's daily metrics."""
    return parse_entity_versions(
        entity_log, ["ad_insight"], ["ad", "day", "spend", "impressions", "clicks"]
    ).select(
        *cols(
            *VERSION_COLUMNS,
            "entity_id AS insight_id",
            "ad",
            insight_date=read_date("day"),
            spend=read_whole("spend"),
            impressions=read_whole("impressions"),
            click_count=read_whole("clicks"),
        )
    )


def ad_insights_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load daily ad metrics, enriched with each ad's ad set and campaign.

    The ad platform restates metrics for recent days, so a newer version overwrites the stored one.
    """
    feeds = Feeds(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    insights = warehouse.table("ad_insights", keys=["insight_id"])

    def merge_batch(batch: DataFrame, _batch_id: int) -> None:
        insights.merge_first(parse_insights(batch), LATEST_VERSION_ORDER)

    _, ads = run_concurrently(
        spark,
        lambda: consume_feed(
            feeds, "entity_log", merge_batch, warehouse.progress_folder("ad_insights")
        ),
        lambda: warehouse.publish(
            "dim_ads", build_ad_hierarchy(feeds.read("entity_log"))
        ),
    )
    output_columns = (
        "insight_id",
        "ad",
        "insight_date",
        "ad_set",
        "ad_campaign",
        "spend",
        "impressions",
        "click_count",
    )
    return lookup_join(insights.read(), ads, "ad").select(
        *cols(*output_columns, **advertising_ratios())
    )
