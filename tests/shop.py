"""Helpers for building test feeds row by row. All names, phones, addresses and messages in the tests are synthetic."""

from __future__ import annotations

import inspect
import itertools
import json
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.sources.files import Folder
from tallyhouse.sources.schemas import FEED_SCHEMAS
from tallyhouse.sources.tables import Warehouse


def at(local_time: str) -> datetime:
    """Parse a timestamp in the shop's time zone (UTC+7), defaulting to noon if only a date is given."""
    return datetime.fromisoformat(
        f"{local_time}{'' if ' ' in local_time else ' 12:00'}+07:00"
    )


def tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a small DataFrame as a sorted list of tuples, with nulls last."""
    rows = (df.selectExpr(*columns) if columns else df).toArrow().to_pylist()
    return sorted(
        (tuple(row.values()) for row in rows),
        key=lambda row: [(v is None, v) for v in row],
    )


def order(
    order_id: int, placed: str | None = "2026-06-01", total: int | None = 100, **fields
) -> dict:
    defaults = {
        "customer_id": 1,
        "status": "completed",
        "source_code": "web",
        "order_code": f"SO{order_id}",
    }
    return {
        "order_id": order_id,
        "created_on": placed and at(placed),
        "total": total,
        **defaults,
        **fields,
    }


def line(
    sku: str | None,
    amount: int | Decimal | None = 100,
    quantity: int | None = 1,
    **fields,
) -> dict:
    return {"sku": sku, "amount": amount, "quantity": quantity, **fields}


def customer(customer_id: int, **fields) -> dict:
    return {"customer_id": customer_id, "customer_code": f"CU{customer_id}", **fields}


def campaign(name: str, targeting: dict, **fields) -> dict:
    return {
        "campaign": {
            "campaign": name,
            "is_active": True,
            "targeting": json.dumps(targeting),
            **fields,
        }
    }


def make_sale_movement(order_code: str, sku: str, cost: float | None, **fields) -> dict:
    defaults = {"trans_type": 301, "export_quantity": 1.0}
    return {
        "document_code": order_code,
        "sku": sku,
        "cost_amount": cost,
        **defaults,
        **fields,
    }


def message(
    msg_id: int,
    feed: str,
    body: dict | str | None,
    entity_type: str | None = "order",
    **fields,
) -> dict:
    body_text = json.dumps(body) if isinstance(body, dict) else body
    received_at = at("2026-06-10") + timedelta(minutes=msg_id)
    return {
        "msg_id": msg_id,
        "feed": feed,
        "entity_type": entity_type,
        "body": body_text,
        "received_at": received_at,
    } | fields


def entity(entity_type: str, entity_id: str, **payload) -> dict:
    return {
        "entity_type": entity_type,
        "entity_id": entity_id,
        "payload": json.dumps(payload),
    }


def sheet(source_file: str, sheet_name: str, *rows: str) -> list[dict]:
    """Build spreadsheet rows from pipe-delimited strings."""
    return [
        {
            "source_file": source_file,
            "sheet": sheet_name,
            "row_no": row_no,
            "cells": row.split("|"),
        }
        for row_no, row in enumerate(rows, 1)
    ]


def listed(list_name: str, entries: dict[str, str]) -> list[dict]:
    return [
        {"mapping": {"list_name": list_name, "from_text": key, "to_text": value}}
        for key, value in entries.items()
    ]


@contextmanager
def stopped_before_commit(table: str) -> Iterator[None]:
    """Inject a failure after a table's files are written but before the commit, and assert that the block raises."""
    original_create_text = Folder.create_text

    def fail_on_table_commit(folder: Folder, name: str, text: str) -> None:
        if folder.path.endswith(f"/{table}"):
            raise InterruptedError(f"stopped before {table}")
        original_create_text(folder, name, text)

    with patch.object(Folder, "create_text", fail_on_table_commit), pytest.raises(
        InterruptedError, match="stopped before"
    ):
        yield


class Shop:
    """Test harness that starts with one web order source and no data. Each delivery adds a file with later timestamps."""

    def __init__(self, spark: SparkSession, folder: Path):
        self.spark = spark
        self.data_dir = folder / "feeds"
        self.warehouse = Warehouse(spark, str(folder / "warehouse"))
        self._numbers = itertools.count(1)
        self.deliver("order_versions")
        self.deliver(
            "config_rows",
            {"order_source": {"source_code": "web", "channel_format": "Web"}},
        )

    def deliver(self, feed: str, *rows: dict) -> None:
        """Append a Parquet file to a feed, filling non-nullable columns with defaults."""
        schema = to_arrow_schema(StructType.fromDDL(FEED_SCHEMAS[feed]))
        feed_dir = self.data_dir / f"{feed}.parquet"
        feed_dir.mkdir(parents=True, exist_ok=True)
        table = pa.Table.from_pylist(
            [self._required_columns() | row for row in rows], schema
        )
        pq.write_table(table, feed_dir / "_arriving")
        (feed_dir / "_arriving").rename(feed_dir / f"{next(self._numbers):06d}.parquet")

    def run(self, job: Callable[..., DataFrame], **options) -> DataFrame:
        if "out_dir" in inspect.signature(job).parameters:
            options = {"out_dir": self.warehouse.root, **options}
        return job(self.spark, str(self.data_dir), **options)

    def stored(self, table: str, *columns: str) -> list[tuple]:
        return tuples(self.warehouse.read(table), *columns)

    def _required_columns(self) -> dict:
        sequence_no = next(self._numbers)
        arrival_time = at("2026-06-16") + timedelta(seconds=sequence_no)
        timestamp_columns = (
            "loaded_at",
            "event_at",
            "observed_at",
            "issued_at",
            "ingested_at",
            "created_at",
            "updated_at",
        )
        return {
            **dict.fromkeys(
                ("record_id", "config_no", "row_no", "item_id"), sequence_no
            ),
            **dict.fromkeys(timestamp_columns, arrival_time),
            **{
                "ingest_method": "webhook",
                "source_file": "ledger.xlsx",
                "move_hash": f"move{sequence_no}",
            },
            **{
                "line_no": 1,
                "is_promo": False,
                "posting_date": date(2026, 5, 1),
                "debit": 0,
                "credit": 0,
            },
        }
