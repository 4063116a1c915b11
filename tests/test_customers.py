from __future__ import annotations

from bisect import bisect_left, bisect_right
from datetime import date

import pytest

from tallyhouse.customers.actions import customer_action_queue
from tallyhouse.customers.benchmarks import customer_value_percentiles_approx
from tallyhouse.customers.cohorts import customer_entry_attributes
from tallyhouse.customers.contacts import customer_contact_cleanup
from tallyhouse.customers.metrics import customer_metrics_refresh
from tallyhouse.customers.propensity import repurchase_propensity
from tallyhouse.customers.retention import active_customers_approx
from tallyhouse.reports.detail import customer_360

from .compare import assert_same_rows, run_reference_sql
from .messy import MessyFeeds
from .shop import at, order, stopped_before_commit, tuples

CUTOFF = date(2026, 3, 19)


def area_under_roc(scored: list[tuple[float, bool]]) -> float:
    negatives = sorted(score for score, label in scored if not label)
    ranks = [
        (bisect_left(negatives, score) + bisect_right(negatives, score)) / 2
        for score, label in scored
        if label
    ]
    return sum(ranks) / (len(ranks) * len(negatives))


def test_incremental_metrics_match_full_rebuild(shop):
    MessyFeeds(seed=3).fill(shop)
    metrics_df = shop.run(
        customer_metrics_refresh,
        cutoffs=[at("2026-05-25"), at("2026-06-05"), at("2026-06-15")],
    )
    assert_same_rows(
        metrics_df, run_reference_sql("customer_metrics_refresh", shop.data_dir)
    )


def test_reassigned_order_updates_both_customers_after_interrupted_run(shop):
    shop.deliver(
        "order_versions",
        order(1, customer_id=1),
        order(2, customer_id=2),
        order(3, customer_id=3),
    )
    shop.run(customer_metrics_refresh)
    shop.deliver("order_versions", order(1, customer_id=2))
    with stopped_before_commit("customer_metrics"):
        shop.run(customer_metrics_refresh)
    metrics_df = shop.run(customer_metrics_refresh, today=date(2026, 7, 1))
    assert tuples(metrics_df, "customer_id", "order_count", "recency_days") == [
        (2, 2, 30),
        (3, 1, 30),
    ]


def test_interrupted_increment_is_rolled_back_when_retry_uses_different_cutoffs(shop):
    shop.deliver("order_versions", order(1, customer_id=1), order(2, customer_id=2))
    with stopped_before_commit("customer_metric_orders"):
        shop.run(customer_metrics_refresh, cutoffs=[])
    shop.run(customer_metrics_refresh, cutoffs=[])
    shop.deliver(
        "order_versions",
        order(
            1, customer_id=3, loaded_at=at("2026-06-10"), modified_on=at("2026-06-10")
        ),
        order(
            2,
            total=70,
            customer_id=2,
            loaded_at=at("2026-06-10"),
            modified_on=at("2026-06-10"),
        ),
        order(
            1, customer_id=4, loaded_at=at("2026-06-12"), modified_on=at("2026-06-12")
        ),
    )
    with stopped_before_commit("customer_metric_orders"):
        shop.run(customer_metrics_refresh, cutoffs=[at("2026-06-11")])
    assert shop.stored("customer_metrics", "customer_id") == [(2,), (3,)]
    metrics_df = shop.run(customer_metrics_refresh, cutoffs=[])
    assert tuples(metrics_df, "customer_id", "order_count", "lifetime_value") == [
        (2, 1, 70),
        (4, 1, 100),
    ]


def test_high_volume_customer_is_aggregated_to_one_row_per_day(shop):
    shop.deliver(
        "order_versions",
        *(order(order_id, f"2026-05-0{order_id % 3 + 1}") for order_id in range(600)),
    )
    shop.deliver("order_versions", order(600, "2026-05-20"), order(601, customer_id=2))
    shop.run(customer_metrics_refresh, cutoffs=[])
    cancelled = order(600, "2026-05-20", status="cancelled")
    undated = order(0, placed=None)
    shop.deliver(
        "order_versions", cancelled, undated, order(601, customer_id=2, status="draft")
    )
    metrics_df = shop.run(customer_metrics_refresh, cutoffs=[])
    actual = tuples(
        metrics_df,
        "customer_id",
        "last_date",
        "order_count",
        "lifetime_value",
        "cancel_rate",
        "gap_days",
    )
    assert actual == [(1, date(2026, 5, 3), 599, 59_900, 1 / 601, 1)]
    daily_counts = shop.stored("customer_days", "day(order_date)", "placed_orders")
    assert daily_counts == [(1, 199), (2, 200), (3, 200), (20, 1), (None, 1)]

    lower_priority_version = order(
        1, total=5, customer_id=9, ingest_method="batch_sync"
    )
    shop.deliver("order_versions", lower_priority_version)
    rerun_df = shop.run(customer_metrics_refresh, cutoffs=[])
    assert set(metrics_df.inputFiles()) <= set(rerun_df.inputFiles()) and tuples(
        rerun_df
    ) == tuples(metrics_df)


def test_entry_attributes_are_unchanged_by_late_arriving_earlier_order(shop):
    shop.deliver("customer_versions", {"customer_id": 1}, {"customer_id": 2})
    shop.deliver("order_versions", order(1, "2026-05-10"))
    shop.run(customer_entry_attributes)
    shop.deliver(
        "order_versions", order(2, "2026-01-10"), order(3, "2026-02-10", customer_id=2)
    )
    assert tuples(
        shop.run(customer_entry_attributes), "customer_id", "month(entry_month)"
    ) == [(1, 5), (2, 2)]


def test_actions_can_be_disabled(shop):
    shop.deliver("customer_versions", {"customer_id": 1}, {"customer_id": 2})
    shop.deliver(
        "order_versions",
        order(1, "2026-05-10", 5_000_000),
        order(2, "2026-05-10", customer_id=2),
    )
    assert tuples(shop.run(customer_action_queue), "action_type") == [
        ("CALL_NOW",),
        ("SECOND_ORDER",),
    ]
    assert tuples(
        shop.run(customer_action_queue, switched_off=["CALL_NOW"]), "customer_id"
    ) == [(2,)]
    with pytest.raises(ValueError, match="CALL_LATER"):
        shop.run(customer_action_queue, switched_off=["CALL_LATER"])


def test_child_tables_preserve_array_positions(shop):
    shop.deliver(
        "customer_versions",
        {
            "customer_id": 1,
            "tags": [None, "a", "a"],
            "addresses": [{"province": "North"}],
        },
    )
    shop.run(customer_contact_cleanup)
    assert shop.stored("customer_tags") == [(1, 2, "a"), (1, 3, "a")]
    assert shop.stored("customer_addresses", "province") == [("North",)]
    assert shop.stored("customer_notes") == []


def test_rolling_buyer_estimates_are_within_tolerance_and_order_counts_are_exact(
    spark, large_sample_dir
):
    estimated = tuples(active_customers_approx(spark, large_sample_dir))
    exact = sorted(
        tuple(row.values())
        for row in run_reference_sql(
            "exact_rolling_buyers", large_sample_dir
        ).to_pylist()
    )
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    assert all(
        abs(actual[3] - expected[3]) <= max(0.04 * expected[3], 1)
        for actual, expected in zip(estimated, exact)
    )


def test_approx_percentiles_are_observed_values_within_rank_tolerance(
    spark, large_sample_dir
):
    profiles = run_reference_sql("customer_profiles", large_sample_dir).to_pylist()
    buyers = [
        row for row in profiles if row["order_count"] >= 2 and row["lifetime_value"] > 0
    ]
    percentiles = tuples(
        customer_value_percentiles_approx(spark, large_sample_dir, accuracy=200)
    )
    assert len(percentiles) == 4 * len(
        {"ALL", *(row["customer_type"] for row in buyers)}
    )
    for group, pct, size, estimate in percentiles:
        values = sorted(
            row["lifetime_value"]
            for row in buyers
            if group in ("ALL", row["customer_type"])
        )
        assert size == len(values)
        assert any(
            abs(rank - size * pct / 100) <= size / 200 + 1
            for rank, v in enumerate(values, 1)
            if v == estimate
        )


def test_propensity_holdout_auc_matches_recency_baseline_and_scores_are_calibrated(
    spark, sample_dir, warehouse
):
    scored = tuples(repurchase_propensity(spark, sample_dir, warehouse.root))
    purchases = [
        row
        for row in run_reference_sql("scoped_orders", sample_dir).to_pylist()
        if row["is_purchase"] and row["is_known"]
    ]
    history = sorted(
        (row["order_date"], row["customer_id"])
        for row in purchases
        if row["order_date"] <= CUTOFF
    )
    repurchaser_ids = {
        row["customer_id"]
        for row in purchases
        if 0 < (row["order_date"] - CUTOFF).days <= 90
    }
    recency_days = {customer_id: (CUTOFF - day).days for day, customer_id in history}
    assert [row[:3] for row in scored] == [
        (customer_id, days, customer_id in repurchaser_ids)
        for customer_id, days in sorted(recency_days.items())
    ]

    model_auc = area_under_roc([(score, label) for _, _, label, score in scored])
    recency_auc = area_under_roc([(-days, label) for _, days, label, _ in scored])
    assert model_auc > recency_auc - 0.03
    assert abs(sum(score - label for _, _, label, score in scored)) / len(scored) < 0.1
    reported_auc = dict(
        tuples(warehouse.read("repurchase_quality"), "ranker", "area_under_roc")
    )
    assert reported_auc == pytest.approx(
        {"model": model_auc, "recency": recency_auc}, abs=1e-3
    )


def test_orders_after_cutoff_do_not_leak_into_scores(shop):
    MessyFeeds(seed=4).fill(shop)
    scores_before = dict(
        tuples(shop.run(repurchase_propensity), "customer_id", "score")
    )
    shop.deliver(
        "order_versions",
        *(order(1000 + n, "2026-03-20", customer_id=n) for n in range(60)),
    )
    assert dict(
        tuples(shop.run(repurchase_propensity), "customer_id", "score")
    ) == pytest.approx(scores_before)


@pytest.mark.parametrize("first_order", ["2026-03-01", "2025-01-01"])
def test_propensity_handles_empty_or_single_class_training_data(
    shop, first_order, caplog
):
    shop.deliver("customer_versions", {"customer_id": 1})
    shop.deliver("order_versions", order(1, first_order))
    ((score,),) = tuples(shop.run(repurchase_propensity), "score")
    assert 0 <= score <= 1
    is_trained = first_order < "2026"
    assert set(shop.stored("repurchase_quality", "is_trained")) == {(is_trained,)}
    assert ("not learned" in caplog.text) != is_trained


def test_customer_360_paginates_full_order_history(shop):
    MessyFeeds(seed=5).fill(shop)
    pages = shop.run(customer_360, page_size=10).orderBy("page").toArrow().to_pylist()
    records = {row["customer_id"]: row for row in pages if row["page"] == 1}
    orders = run_reference_sql("order_profits", shop.data_dir).to_pylist()
    orders.sort(
        key=lambda row: (row["created_on"] or at("1900-01-01"), row["order_id"]),
        reverse=True,
    )
    expected = {
        name: run_reference_sql(name, shop.data_dir).to_pylist()
        for name in (
            "customer_segments",
            "customer_benchmarks",
            "customer_status_snapshots",
        )
    }
    assert {key: row["value"]["tier"] for key, row in records.items()} == {
        row["customer_id"]: row["tier"] for row in expected["customer_segments"]
    }
    assert {
        key: row["benchmarks"]["rank_band"]
        for key, row in records.items()
        if row["benchmarks"]
    } == {
        row["customer_id"]: row["rank_band"] for row in expected["customer_benchmarks"]
    }
    assert sum(len(row["status_timeline"]) for row in records.values()) == len(
        expected["customer_status_snapshots"]
    )
    assert max(row["history_pages"] for row in records.values()) > 5
    for customer_id, record in records.items():
        history = [row for row in orders if row["customer_id"] == customer_id]
        paged = [
            row["order_history"] for row in pages if row["customer_id"] == customer_id
        ]
        assert max(map(len, paged)) <= 10 and len(paged) == max(
            record["history_pages"], 1
        )
        for field in ("order_id", "channel_profit"):
            assert [row[field] for page in paged for row in page] == pytest.approx(
                [row[field] for row in history]
            )
