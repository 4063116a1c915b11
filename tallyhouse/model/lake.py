"""Single entry point for the current-state view of every feed."""

from __future__ import annotations

from collections.abc import Collection
from copy import copy
from datetime import datetime
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.dates import month_start_of
from tallyhouse.functions.expressions import cols, is_true, literal, is_in
from tallyhouse.operators.joins import semi_join
from tallyhouse.operators.picking import first_per_key
from tallyhouse.periods import Period
from tallyhouse.sources.feeds import Feeds
from tallyhouse.sources.scratch import stage_all
from tallyhouse.sources.settings import Settings
from tallyhouse.sources.tables import Table

from .catalogue import get_current_catalogue
from .customers import get_current_customers
from .entities import get_current_returns
from .orders import (
    HEADER_COLUMNS,
    current_orders,
    get_current_orders_in_period,
    placed_in_period_expr,
    with_channel_scope,
    with_customer_scope,
    with_measures,
)
from .versions import LATEST_IMPORT_ORDER, LATEST_CRM_VERSION_ORDER

# Set this to the `current_orders` table maintained by `order_state_upsert` so jobs can skip sorting the version log.
CURRENT_ORDERS_CONFIG_KEY = "spark.tallyhouse.currentOrders"

SERVICE_PREFIX = "SVC-"

INVOICE_LINE_KEY = ("voucher_no", "line_no")
JOURNAL_LINE_KEY = (
    "account",
    "posting_date",
    "voucher_no",
    "offset_account",
    "debit",
    "credit",
)
# An order has one payout row of each kind, but can have any number of distinct adjustments.
PAYOUT_KEY = (
    "order_code",
    "row_kind",
    "IF(row_kind = 'adjustment', struct(payout_date, adjustment_type, adjustment_amount), NULL)",
)


class Lake:
    """Lazy views over the feeds in a data directory.

    Spark prunes unused columns, but cannot prune unused struct fields inside arrays. To avoid reading and shuffling
    them, list the fields a job needs, as in `Lake(spark, data_dir, line_items=["sku", "amount"])`.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, **list_fields: Collection[str]
    ):
        self.spark = spark
        self.feeds = Feeds(spark, data_dir)
        self._list_fields = list_fields
        self._loaded_before: datetime | None = None
        self._raw: dict[str, DataFrame] = {}
        self._given: dict[str, DataFrame] = {}

    def raw(self, feed: str) -> DataFrame:
        """Return a feed's raw rows as of first access, so that every step of a job sees the same snapshot."""
        if feed not in self._raw:
            self._raw.setdefault(feed, self.feeds.read(feed, **self._list_fields))
        df = self._raw[feed]
        if self._loaded_before and "loaded_at" in df.columns:
            return df.filter(f"loaded_at < {literal(self._loaded_before)}")
        return df

    def _changed(self, **overrides: Any) -> Lake:
        """Return a copy with the given attributes overridden and its cached views invalidated."""
        lake = copy(self)
        instance_attrs = {
            name: value for name, value in vars(lake).items() if not hasattr(Lake, name)
        }
        lake.__dict__ = instance_attrs | self._given | overrides
        return lake

    def as_loaded_before(self, cutoff: datetime) -> Lake:
        """Return a point-in-time view of the lake, limited to rows loaded before `cutoff`."""
        return self._changed(_loaded_before=cutoff)

    def with_feeds(self, **feeds: DataFrame) -> Lake:
        """Return a copy with the given raw feeds overridden."""
        return self._changed(_raw=self._raw | feeds)

    def with_current(self, **views: DataFrame) -> Lake:
        """Return a copy with the given views, such as `orders` or `customers`, overridden."""
        return self._changed(_given=self._given | views, **views)

    def with_staged(self, **views: DataFrame) -> Lake:
        """Like `with_current`, but materialize the views once for jobs that read them repeatedly."""
        return self.with_current(**dict(zip(views, stage_all(*views.values()))))

    def with_orders_at_hand(self, *extra_columns: str) -> Lake:
        """Return a lake that sorts the order log at most once, materializing current orders if needed.

        Orders may be pruned to `HEADER_COLUMNS` and `extra_columns`.
        """
        if self._has_current_orders:
            return self
        selected_cols = (
            name
            for name in self.orders.columns
            if name in (*HEADER_COLUMNS, *extra_columns)
        )
        return self.with_staged(orders=self.orders.selectExpr(*selected_cols))

    def placed_in(self, period: Period) -> Lake:
        """Return a copy with only the orders placed in `period`, without deduplicating the entire version log."""
        if self._has_current_orders:
            return self.with_current(
                orders=self.orders.filter(placed_in_period_expr(period))
            )
        return self.with_current(
            orders=get_current_orders_in_period(self.raw("order_versions"), period)
        )

    def about_codes_of(self, orders: DataFrame) -> Lake:
        """Return a copy with orders, stock moves, invoice lines and payouts filtered to the order codes in `orders`."""
        orders_with_code = orders.filter("order_code IS NOT NULL")
        return self.with_feeds(
            invoice_lines=semi_join(
                self.raw("invoice_lines"),
                orders_with_code,
                {"voucher_no": "order_code"},
            ),
            payout_rows=semi_join(
                self.raw("payout_rows"), orders_with_code, "order_code"
            ),
        ).with_current(
            orders=semi_join(self.orders, orders_with_code, "order_code"),
            moves=semi_join(
                self.moves, orders_with_code, {"document_code": "order_code"}
            ),
        )

    @property
    def _has_current_orders(self) -> bool:
        return "orders" in self._given or bool(self._maintained_orders)

    @property
    def _maintained_orders(self) -> str | None:
        return (
            None
            if self._loaded_before
            else self.spark.conf.get(CURRENT_ORDERS_CONFIG_KEY, None)
        )

    @property
    def settings(self) -> Settings:
        return self.feeds.settings

    @cached_property
    def orders(self) -> DataFrame:
        """All orders, in any status."""
        if self._maintained_orders:
            stored_orders = Table(self.spark, self._maintained_orders).read()
            return with_measures(
                stored_orders.select(*self.raw("order_versions").columns)
            )
        return current_orders(self.raw("order_versions"))

    @cached_property
    def channel_orders(self) -> DataFrame:
        """All orders, with their channel format and sales scope."""
        return with_channel_scope(self.orders, self.settings)

    @cached_property
    def sales_orders(self) -> DataFrame:
        """Orders from sales channels, in any status."""
        return self.channel_orders.filter("scope_sales")

    @cached_property
    def scoped_orders(self) -> DataFrame:
        """All orders, with their sales, retail and B2B scopes."""
        return with_customer_scope(self.channel_orders, self.customers)

    @cached_property
    def customers(self) -> DataFrame:
        return get_current_customers(self.raw("customer_versions"))

    @cached_property
    def retail_customer_ids(self) -> DataFrame:
        return self.customers.filter("customer_type = 'RETAIL'").select("customer_id")

    @cached_property
    def catalogue(self) -> DataFrame:
        return get_current_catalogue(self.raw("product_versions"))

    @cached_property
    def returns(self) -> DataFrame:
        return get_current_returns(self.raw("entity_log"))

    @cached_property
    def moves(self) -> DataFrame:
        """Stock transactions, deduplicated to the most recently loaded row of each."""
        return first_per_key(self.raw("stock_moves"), ["move_hash"], ["loaded_at DESC"])

    @cached_property
    def invoice_lines(self) -> DataFrame:
        """Deduplicated sales ledger lines."""
        latest_lines = first_per_key(
            self.raw("invoice_lines"), INVOICE_LINE_KEY, LATEST_IMPORT_ORDER
        )
        return latest_lines.select(
            *cols(
                "*", is_service=is_true(f"startswith(product_code, '{SERVICE_PREFIX}')")
            )
        )

    @cached_property
    def payouts(self) -> DataFrame:
        """Deduplicated marketplace statement rows."""
        return first_per_key(self.raw("payout_rows"), PAYOUT_KEY, LATEST_IMPORT_ORDER)

    @cached_property
    def journal(self) -> DataFrame:
        """Deduplicated general ledger lines."""
        latest_lines = first_per_key(
            self.raw("journal_lines"), JOURNAL_LINE_KEY, LATEST_IMPORT_ORDER
        )
        return latest_lines.select(
            *cols("*", period_month=month_start_of("posting_date"))
        )

    def crm(self, *kinds: str) -> DataFrame:
        """Return the latest version of each CRM item of the given kinds."""
        versions = self.raw("crm_records").filter(is_in("kind", kinds))
        return first_per_key(versions, ["kind", "item_id"], LATEST_CRM_VERSION_ORDER)
