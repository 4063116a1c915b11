"""Propagate applied customer merges to other CRM tables by remapping merged customer ids to their survivors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from tallyhouse.model.lake import Lake
from tallyhouse.operators.joins import lookup_join, anti_join
from tallyhouse.operators.picking import first_per_key
from tallyhouse.sources.constants import create_empty_df
from tallyhouse.sources.tables import Table, Warehouse


class SurvivorResolver:
    """Resolve customer ids using the warehouse's `merge_log`. If the table is missing, every id maps to itself."""

    def __init__(self, warehouse: Warehouse):
        empty_df = create_empty_df(
            warehouse.spark, "customer_id BIGINT, final_customer_id BIGINT"
        )
        self._absorbed = (
            warehouse.table("merge_log").read(like=empty_df).select(*empty_df.columns)
        )

    def resolve(self, df: DataFrame, column: str = "customer_id") -> DataFrame:
        """Replace each merged customer id in `column` with the id of its final survivor."""
        joined = lookup_join(df, self._absorbed, {column: "customer_id"})
        return joined.withColumn(column, coalesce("final_customer_id", column)).drop(
            "final_customer_id"
        )

    def only(self, df: DataFrame) -> DataFrame:
        """Return the rows whose customer has not been merged into another."""
        return anti_join(df, self._absorbed, "customer_id")

    def add_once(self, table: Table, df: DataFrame, order: Sequence[str]) -> DataFrame:
        """Insert rows whose survivor-resolved key is new to the table, and return the first row per resolved key."""
        resolved = self.resolve(df.selectExpr(*table.keys, "struct(*) AS given"))
        stored = table.insert_new(
            anti_join(resolved, self.resolve(table.read(like=df)), table.keys).select(
                "given.*"
            )
        )
        return first_per_key(self.resolve(stored), table.keys, order)

    def merged(self, lake: Lake) -> Lake:
        """Return the lake with merged customers removed and their orders and CRM items reassigned to the survivors."""
        lake = lake.with_feeds(crm_records=self.resolve(lake.raw("crm_records")))
        return lake.with_current(
            orders=self.resolve(lake.orders), customers=self.only(lake.customers)
        )
