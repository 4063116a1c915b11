"""Test the CRM jobs across multiple runs. All names, phone numbers and notes are synthetic."""

from __future__ import annotations

import random
from datetime import date, timedelta
from itertools import combinations
from pathlib import Path
from unicodedata import normalize

import pyarrow.parquet as pq
import pytest

from tallyhouse.crm.briefs import outreach_briefs
from tallyhouse.crm.campaigns import (
    campaign_audience_overlap,
    campaign_matching,
    segment_campaign_conversions,
)
from tallyhouse.crm.episodes import action_episode_tracking
from tallyhouse.crm.exports import audience_delta_push, crm_writeback_export
from tallyhouse.crm.identities import party_identity_build
from tallyhouse.crm.merges import resolve_merge_requests, party_merge_apply
from tallyhouse.crm.optins import optin_identity_resolution, voucher_attribution
from tallyhouse.crm.quotas import campaign_quota_assignment
from tallyhouse.crm.search import customer_search_tokens, customer_term_lookup
from tallyhouse.crm.targeting import meets
from tallyhouse.plans.crm_refresh import crm_survivor_refresh
from tallyhouse.sources.constants import create_names_df, create_small_df

from .shop import (
    at,
    campaign,
    customer,
    entity,
    line,
    order,
    make_sale_movement,
    stopped_before_commit,
    tuples,
)


def test_rerun_preserves_identity_owners_and_non_null_party_fields(shop):
    shop.deliver(
        "customer_versions",
        customer(2, phone="0901", full_name="Bo", created_on=at("2026-02-01")),
    )
    shop.run(party_identity_build)
    older = customer(1, phone="+84901", created_on=at("2026-01-01"))
    shop.deliver(
        "customer_versions",
        older,
        customer(2, phone="0901", full_name="Bob", email="B@mail.example"),
    )
    identities_df = shop.run(party_identity_build).filter("identity_type <> 'code'")
    assert tuples(identities_df) == [
        ("email", "b@mail.example", 2, 1),
        ("phone", "0901", 2, 2),
    ]
    assert shop.stored("parties") == [
        (1, None, "0901", None),
        (2, "Bo", "0901", "b@mail.example"),
    ]


def test_merge_resolution_matches_sequential_processing(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    rng = random.Random(6)
    conflict_chain = [(n + 1, n) for n in range(100, 130)]
    pairs = conflict_chain + [tuple(rng.sample(range(30), 2)) for _ in range(60)]
    pairs += [
        tuple(rng.sample(range(1000 + n % 20 * 5, 1005 + n % 20 * 5), 2))
        for n in range(200)
    ]
    merged_ids, expected = set(), []
    for item_id, (source, target) in enumerate(pairs):
        if not merged_ids & {source, target}:
            merged_ids.add(source)
            expected.append((item_id,))
    rows = [
        {
            "created_at": at("2026-06-01") + timedelta(n // 3),
            "item_id": n,
            "customer_id": a,
            "into_customer_id": b,
        }
        for n, (a, b) in enumerate(pairs)
    ]
    schema = "created_at TIMESTAMP, item_id BIGINT, customer_id BIGINT, into_customer_id BIGINT"
    requests_df = create_small_df(
        spark, rng.sample(rows, len(rows)), schema
    ).repartition(3)
    assert tuples(resolve_merge_requests(requests_df), "item_id") == expected


def test_merge_reassigns_identities_to_final_survivor_and_can_be_undone(shop):
    shop.deliver("customer_versions", *map(customer, (1, 2, 3)))
    shop.deliver(
        "crm_records",
        *(
            {"kind": "merge", "item_id": n, "customer_id": n, "into_customer_id": n + 1}
            for n in (1, 2)
        ),
    )
    shop.run(party_merge_apply)
    assert shop.stored("identities", "identity_value", "owner_id") == [
        ("CU1", 3),
        ("CU2", 3),
        ("CU3", 3),
    ]
    assert shop.stored("merge_log", "item_id", "into_customer_id") == [(1, 2), (2, 3)]
    shop.run(party_merge_apply, undo=[2])
    assert tuples(shop.run(party_merge_apply), "outcome", "final_customer_id") == [
        ("applied", 2),
        ("undone", None),
    ]
    assert shop.stored("identities", "identity_value", "owner_id") == [
        ("CU1", 2),
        ("CU2", 2),
        ("CU3", 3),
    ]


def test_later_merge_propagates_to_downstream_tables(shop):
    def read_outbox() -> list[tuple]:
        outbox_df = shop.spark.read.parquet(
            shop.warehouse.latest_export("audience_outbox")
        )
        return tuples(outbox_df, "customer_id", "change_kind", "is_contactable")

    shop.deliver(
        "customer_versions",
        customer(1, full_name="Old Name", phone="0901"),
        customer(2, full_name="New"),
    )
    shop.deliver(
        "order_versions",
        order(1, "2026-01-01", 30),
        order(2, "2026-06-10", 5, customer_id=2),
    )
    lapsed = campaign("lapsed", {"recency_days": {"gt": 90}})
    big = campaign("big", {"lifetime_value": {"gte": 30}})
    shop.deliver("config_rows", lapsed, big)
    assert tuples(shop.run(crm_survivor_refresh), "party_id", "segments") == [
        (1, ["big", "lapsed"]),
        (2, []),
    ]
    assert read_outbox() == [(1, "new", True), (2, "new", False)]

    manual_member_df = shop.spark.sql(
        "SELECT 'friends' AS campaign, 1L AS customer_id, 'manual' AS origin"
    )
    shop.warehouse.table("segment_members").append(manual_member_df)
    shop.deliver(
        "crm_records", {"kind": "merge", "customer_id": 1, "into_customer_id": 2}
    )
    expected = [(2, 2, 3, 6, 2, 35, 7, ["big", "friends"])]
    assert tuples(shop.run(crm_survivor_refresh)) == expected
    assert read_outbox() == [(1, "removed", None), (2, "changed", True)]
    assert (tuples(shop.run(crm_survivor_refresh)), read_outbox()) == (expected, [])
    shop.run(crm_survivor_refresh, force_push=True)
    assert (read_outbox(), shop.stored("audience_sent", "customer_id")) == (
        [(2, "unchanged", True)],
        [(2,)],
    )


def test_survivor_inherits_voucher_without_duplicate_issuance(shop):
    shop.deliver("config_rows", campaign("hello", {}, voucher_code="HI"))
    shop.deliver("customer_versions", customer(1), customer(2))
    shop.deliver(
        "entity_log",
        entity("optin", "a", buyer_code="CU1", phone="0901", campaign="hello"),
    )
    shop.run(voucher_attribution)
    shop.deliver(
        "crm_records", {"kind": "merge", "customer_id": 1, "into_customer_id": 2}
    )
    shop.deliver("order_versions", order(5, coupon_code="HI", customer_id=2))
    shop.run(party_merge_apply)
    assert tuples(shop.run(voucher_attribution), "customer_id", "order_id") == [(2, 5)]
    assert shop.warehouse.read("vouchers").count() == 1


def test_overlap_and_conversions_scale_to_200_campaigns(shop):
    shop.deliver("customer_versions", *map(customer, range(200)))
    shop.deliver(
        "order_versions",
        *(order(n, "2026-06-01", n, customer_id=n) for n in range(200)),
    )
    start_dates = [date(2026, 6, 1 + n % 2) for n in range(200)]
    rules = [{"lifetime_value": {"gte": n}} for n in range(200)]
    campaigns = (
        campaign(f"{n:03d}", rules[n], priority=n % 3, valid_from=start_dates[n])
        for n in range(200)
    )
    shop.deliver("config_rows", *campaigns)
    assert tuples(shop.run(campaign_audience_overlap)) == [
        (
            f"{a:03d}",
            f"{b:03d}",
            200 - a,
            200 - b,
            200 - b,
            f"{a if a % 3 <= b % 3 else b:03d}",
        )
        for a, b in combinations(range(200), 2)
    ]
    conversions = tuples(
        shop.run(segment_campaign_conversions), "campaign", "converted"
    )
    assert conversions == [(f"{n:03d}", 0 if n % 2 else 200 - n) for n in range(200)]


def test_optin_replay_is_idempotent_and_never_downgrades_contact_quality(shop):
    shop.deliver(
        "customer_versions",
        customer(1, phone="09**"),
        customer(2, phone="0902"),
        customer(3),
        customer(4),
    )
    optins = [
        ("a", "CU1", "0901"),
        ("b", "CU2", "0902"),
        ("c", "CU3", "+84 901"),
        ("d", "CU4", None),
    ]
    shop.deliver(
        "entity_log",
        *(
            entity("optin", t, buyer_code=code, phone=phone, chat_uid="x")
            for t, code, phone in optins
        ),
    )
    first_run = tuples(
        shop.run(optin_identity_resolution), "token", "outcome", "resolved_id"
    )
    assert first_run == [
        ("a", "assigned", 1),
        ("b", "verified", 2),
        ("c", "review", 1),
        ("d", "chat_only", 4),
    ]
    assert shop.stored("optin_reviews", "token") == [("c",)]

    shop.deliver(
        "entity_log", entity("optin", "b", buyer_code="CU2", phone="0902", is_gift=True)
    )
    second_run = tuples(
        shop.run(optin_identity_resolution), "token", "outcome", "resolved_id"
    )
    assert second_run == [first_run[0], ("b", "linked", 2), *first_run[2:]]
    assert ("0901", 1) in shop.stored("identities", "identity_value", "owner_id")
    qualities = [
        quality
        for _, quality in shop.stored("contact_quality", "customer_id", "quality")
    ]
    assert qualities == ["unverified", "verified", "masked", "chat_follower"]


def test_voucher_handles_late_arriving_customer_and_keeps_first_recorded_redemption(
    shop,
):
    shop.deliver("config_rows", campaign("hello", {}, voucher_code="HI"))
    shop.deliver(
        "entity_log",
        entity("optin", "a", buyer_code="CU1", phone="0901", campaign="hello"),
    )
    shop.deliver("order_versions", order(5, "2026-06-05", coupon_code="HI"))
    assert shop.run(voucher_attribution).count() == 0
    shop.deliver("customer_versions", customer(1))
    shop.run(voucher_attribution)
    shop.deliver("order_versions", order(4, "2026-06-04", coupon_code="HI"))
    assert tuples(
        shop.run(voucher_attribution), "voucher_code", "customer_id", "order_id"
    ) == [("HI", 1, 5)]


def test_targeting_rules(spark):
    profile_df = spark.sql(
        "SELECT 'RETAIL' AS customer_type, 2L AS order_count, int(NULL) AS recency_days"
    )
    cases = {
        '{"order_count": "2", "customer_type": ["STAFF", "RETAIL"]}': True,
        '{"order_count": {"gte": 2, "lt": 2.5}}': True,
        '{"order_count": {"gt": 2}}': False,
        '{"order_count": []}': False,
        '{"customer_type": "retail"}': False,
        '{"recency_days": {"not_in": [5]}}': True,
        '{"recency_days": {"lte": 5}}': False,
        '{"shoe_size": 42}': False,
        None: True,
    }
    assert dict(zip(cases, profile_df.selectExpr(*map(meets, cases)).first())) == cases


def test_audience_sizes_include_empty_campaigns(shop):
    shop.deliver("customer_versions", customer(1))
    shop.deliver(
        "config_rows",
        campaign("a", {}),
        campaign("b", {}, priority=1),
        campaign("c", {"order_count": 9}),
    )
    shop.run(campaign_matching)
    assert shop.stored("campaign_audiences") == [("a", 1, 0), ("b", 1, 1), ("c", 0, 0)]


def test_segment_refresh_preserves_manual_members_and_conversions(shop):
    shop.deliver(
        "config_rows", campaign("once", {"order_count": 1}, valid_from=date(2026, 6, 1))
    )
    shop.deliver("customer_versions", customer(1), customer(2))
    shop.deliver("order_versions", order(1, "2026-06-09", 70))
    shop.run(segment_campaign_conversions)
    manual_member_df = shop.spark.sql(
        "SELECT 'once' AS campaign, 2L AS customer_id, 'manual' AS origin"
    )
    shop.warehouse.table("segment_members").append(manual_member_df)
    shop.deliver("order_versions", order(2, "2026-06-02", 999))
    assert tuples(shop.run(segment_campaign_conversions)) == [
        ("once", 1, 2, 1, 70, 0.5)
    ]
    assert shop.stored("segment_members") == [("once", 2, "manual")]


def test_episodes_persist_change_and_close_across_daily_runs(shop):
    shop.deliver("customer_versions", *map(customer, (1, 2, 3)))
    second_order_due = order(1, "2026-05-05")
    about_to_lapse = order(2, "2026-05-02", customer_id=2)
    shop.deliver(
        "order_versions",
        second_order_due,
        about_to_lapse,
        order(3, "2026-03-18", 9_000_000, customer_id=3),
    )
    columns = ("customer_id", "action_type", "string(pending_since)", "episode_id")
    first_day = tuples(
        shop.run(action_episode_tracking, today=date(2026, 6, 16)), *columns
    )
    second_day = tuples(
        shop.run(action_episode_tracking, today=date(2026, 6, 17)), *columns
    )
    assert [row[1:3] for row in first_day] == [("SECOND_ORDER", "2026-06-03")] * 2 + [
        ("CALL_NOW", "2026-06-03")
    ]
    assert [second_day[0], second_day[1][:3]] == [
        first_day[0],
        (3, "WIN_BACK", "2026-06-17"),
    ]
    assert (
        tuples(shop.run(action_episode_tracking, today=date(2026, 6, 17)), *columns)
        == second_day
    )


def test_private_note_body_is_never_written_to_warehouse(shop):
    def note(item_id: int, status: str, day: str, body: str) -> dict:
        return {
            "kind": "note",
            "item_id": item_id,
            "status": status,
            "updated_at": at(day),
            "body": body,
        }

    made_private = note(1, "team", "2026-05-01", "secret"), note(
        1, "private", "2026-06-02", "secret"
    )
    shop.deliver(
        "crm_records",
        *made_private,
        note(2, "private", "2026-05-01", "secret"),
        note(2, "team", "2026-05-02", "hi"),
    )
    assert tuples(shop.run(crm_writeback_export), "item_id") == [(2,)]
    shop.deliver("crm_records", note(2, "deleted", "2026-06-03", "secret"))
    assert shop.run(crm_writeback_export).count() == 0
    assert shop.warehouse.read("crm_version_log").count() == 5
    file_rows = [
        pq.ParquetFile(path).read().to_pylist()
        for path in Path(shop.warehouse.root).rglob("*.parquet")
    ]
    assert "secret" not in str(file_rows)


def test_push_is_marked_sent_only_after_outbox_commit(shop):
    shop.deliver(
        "customer_versions", customer(1, loaded_at=at("2026-06-01")), customer(2)
    )
    with stopped_before_commit("audience_outbox"):
        shop.run(audience_delta_push)
    assert tuples(shop.run(audience_delta_push), "customer_id", "change_kind") == [
        (2, "new")
    ]
    assert shop.run(audience_delta_push).count() == 0
    shop.deliver("order_versions", order(1, total=5_000_000))
    assert tuples(shop.run(audience_delta_push), "change_kind", "value_group") == [
        ("changed", "SILVER")
    ]


def test_customer_search_matches_any_identifier(shop):
    first = customer(
        1, full_name="Trần Đạt", phone="0901234567", email="An@mail.example"
    )
    shop.deliver(
        "customer_versions",
        first,
        customer(2, full_name=normalize("NFD", "TRẦN"), phone="0901234567"),
    )
    shop.deliver("order_versions", order(7, customer_id=2))
    tokens_df = shop.run(customer_search_tokens)
    assert tuples(tokens_df.filter("token_type = 'name'"), "customer_id", "token") == [
        (1, "tran"),
        (1, "đat"),
        (2, "tran"),
    ]
    terms = [
        "090 123 4567",
        " AN@mail.example",
        "cu2",
        "cu2",
        "2",
        "+84901234567",
        " ",
        None,
    ]
    create_names_df(shop.spark, "term", terms).write.parquet(
        str(shop.data_dir / "search_terms.parquet")
    )
    assert tuples(
        shop.run(customer_term_lookup),
        "term",
        "customer_id",
        "matched_by",
        "candidates",
    ) == [
        ("090 123 4567", 1, "phone", 2),
        ("090 123 4567", 2, "phone", 2),
        ("2", 2, "id", 1),
        ("AN@mail.example", 1, "email", 1),
        ("cu2", 2, "code", 1),
    ]
    assert shop.stored("customer_terms_unmatched") == [("+84901234567",)]


def test_note_made_private_with_same_timestamp_is_removed(shop):
    note = {
        "kind": "note",
        "item_id": 1,
        "updated_at": at("2026-06-01"),
        "body": "made up",
    }
    shop.deliver("crm_records", note | {"status": "team"})
    shop.run(crm_writeback_export)
    shop.deliver("crm_records", note | {"status": "private"}, note | {"kind": "task"})
    assert tuples(shop.run(crm_writeback_export), "kind") == [("task",)]
    assert shop.stored("crm_note") == []


def test_conversion_is_counted_once_after_merge_and_undo(shop):
    def run_funnel() -> list[tuple]:
        return tuples(
            shop.run(segment_campaign_conversions),
            "members",
            "targets",
            "converted",
            "revenue",
        )

    shop.deliver("config_rows", campaign("hello", {}, valid_from=date(2026, 1, 1)))
    shop.deliver("customer_versions", customer(1), customer(2))
    shop.deliver("order_versions", order(1, customer_id=2))
    assert run_funnel() == [(2, 2, 1, 100)]
    shop.deliver(
        "crm_records",
        {"kind": "merge", "item_id": 77, "customer_id": 2, "into_customer_id": 1},
    )
    shop.run(party_merge_apply)
    assert run_funnel() == [(1, 1, 1, 100)]
    shop.run(party_merge_apply, undo=[77])
    assert run_funnel() == [(2, 2, 1, 100)]


def test_quotas_overflow_to_next_campaign(shop):
    buyer_rule = {"order_count": {"gte": 1}}
    gold, silver = (
        campaign(name, buyer_rule, priority=1, voucher_code="V")
        for name in ("gold", "silver")
    )
    shop.deliver(
        "config_rows", silver, gold, campaign("rest", {"lifetime_value": {"gt": 100}})
    )
    shop.deliver(
        "customer_versions",
        *map(customer, range(1, 6)),
        customer(6, created_on=at("2020-01-01")),
    )
    shop.deliver(
        "order_versions",
        *(order(n, customer_id=n, total=100 + (n == 4)) for n in (1, 2, 3, 4, 6)),
    )
    shop.deliver(
        "entity_log",
        *[entity("scan", "t", campaign="gold")] * 2,
        entity("scan", "u", campaign="Gold"),
    )
    for _ in range(2):
        assert tuples(shop.run(campaign_quota_assignment, customers_per_voucher=3)) == [
            (1, "silver", 2, 1, "assigned"),
            (2, "silver", 2, 2, "assigned"),
            (3, None, None, None, "exhausted"),
            (4, "rest", 3, 1, "assigned"),
            (5, None, None, None, "no_match"),
            (6, "gold", 1, 2, "assigned"),
        ]
    assert shop.stored("campaign_use") == [
        ("gold", 2, 1, 2),
        ("rest", None, 0, 1),
        ("silver", 2, 0, 2),
    ]

    quotas_df = shop.spark.sql(
        "SELECT * FROM VALUES ('gold', 0L), ('silver', 1L), ('gone', 1L) AS t(campaign, quota)"
    )
    quotas_df.write.parquet(str(shop.data_dir / "campaign_quotas.parquet"))
    shop.run(campaign_quota_assignment, quotas=["silver="])
    assert shop.stored("campaign_use") == [
        ("gold", 0, 1, 1),
        ("rest", None, 0, 0),
        ("silver", None, 0, 5),
    ]
    with pytest.raises(ValueError, match="live campaign"):
        shop.run(campaign_quota_assignment, quotas=["glod=3"])


def test_briefs_select_profitable_repeat_buyers_and_include_latest_notes(shop):
    def item(kind: str, item_id: int, created: str, **fields) -> dict:
        return {
            "kind": kind,
            "item_id": item_id,
            "customer_id": 1,
            "created_at": at(created),
            "body": " hi ",
            **fields,
        }

    shop.deliver(
        "customer_versions",
        *(customer(n, phone="09**" if n == 2 else "0901234") for n in (1, 2, 3, 4)),
    )
    for buyer, cost in ((1, 40.0), (2, 40.0), (3, 140.0), (4, None)):
        days = enumerate(("2026-05-01", "2026-05-11"), 10 * buyer)
        shop.deliver(
            "order_versions",
            *(
                order(n, day, customer_id=buyer, line_items=[line("A")])
                for n, day in days
            ),
        )
        shop.deliver(
            "stock_moves",
            *([make_sale_movement(f"SO{10 * buyer}", "A", cost)] if cost else []),
        )
    same_day = item("activity", 1, "2026-06-02 18:00"), item(
        "note", 2, "2026-06-02 00:00"
    )
    excluded = item("note", 3, "2026-06-03", status="deleted"), item(
        "activity", 4, "2026-06-03", body=None
    )
    shop.deliver(
        "crm_records",
        *same_day,
        *excluded,
        *(item("note", n, "2026-06-01 23:59") for n in range(5, 9)),
    )
    briefs_df = shop.run(outreach_briefs, recent_days=37, mask_phones=True)
    summary = tuples(
        briefs_df,
        "* EXCEPT (recent_notes)",
        "recent_notes.item_id",
        "recent_notes[0].body",
    )
    assert summary == [(1, "BRONZE", "OVERDUE", 37, "A", 0.6, [2, 1, 8, 7, 6], "hi")]
    assert shop.stored("outreach_briefs", "phone", "pay_habit", "to_median") == [
        ("****234", "PREPAID", 1.0)
    ]
    assert shop.run(outreach_briefs, supply_only=True).count() == 0
