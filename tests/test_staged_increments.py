from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import DataFrameWriter

from tallyhouse.customers.metrics import customer_metrics_refresh
from tallyhouse.streaming.progress import (
    get_catch_up_cutoffs,
    split_by_cutoffs,
    staged_increments,
)

from .shop import at, order, tuples

MONTH, DAY = get_catch_up_cutoffs(date(2026, 6, 17))


@pytest.mark.parametrize("cutoffs", [[], [DAY, MONTH, DAY]])
@pytest.mark.parametrize(
    "times", [[], [None], [None, MONTH, MONTH, at("2026-06-05"), DAY, at("2026-06-18")]]
)
def test_staged_increments_match_split_by_cutoffs(spark, times, cutoffs):
    batch_df = spark.createDataFrame(
        list(enumerate(times)), "id INT, loaded_at TIMESTAMP"
    )
    with staged_increments(batch_df, "loaded_at", cutoffs) as increments:
        assert list(map(tuples, increments)) == list(
            map(tuples, split_by_cutoffs(batch_df, "loaded_at", cutoffs))
        )


def test_customer_metrics_scan_batch_once_and_look_up_existing_rows_once(
    shop, monkeypatch
):
    early_load = {"loaded_at": at("2026-05-20")}
    late_load = {"loaded_at": at("2026-06-10"), "modified_on": at("2026-06-10")}
    shop.deliver(
        "order_versions",
        *[
            order(
                1,
                "2026-05-01",
                10,
                customer_id=1,
                modified_on=at("2026-05-01"),
                **early_load,
            )
        ]
        * 2,
        order(2, "2026-05-02", 20, customer_id=None, **early_load),
        order(3, "2026-05-03", 30, customer_id=2, **early_load) | {"order_id": None},
        order(1, "2026-05-01", 15, customer_id=2, **late_load),
    )
    plans = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, path, **options):
        plans.append(
            (
                writer._df._jdf.queryExecution().optimizedPlan().toString(),
                "".join(writer._df.inputFiles()),
            )
        )
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    metrics = shop.run(customer_metrics_refresh)
    assert tuples(metrics, "customer_id", "order_count", "lifetime_value") == [
        (2, 2, 45)
    ]
    assert sum("LogicalRDD" in plan for plan, _ in plans) == 1
    for table in ("customer_metric_orders", "customer_days"):
        assert (
            sum(f"/{table}/" in files for _, files in plans) == 2
        ), "one lookup and one rewrite"
