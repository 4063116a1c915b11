from __future__ import annotations

from tallyhouse.star.channels import order_channel_assignment
from tallyhouse.star.deliveries import shipment_delivery_times
from tallyhouse.star.dimensions import build_date_dimension, build_time_dimension
from tallyhouse.star.facts import fact_order_lines, fact_orders
from tallyhouse.star.geography import dim_geography
from tallyhouse.star.teams import team_sales_attribution
from tallyhouse.star.transitions import order_transitions

from .shop import at, line, order, sheet, tuples


def test_geography_keys_are_consistent_across_facts_and_dimension(shop):
    shop.deliver(
        "order_versions",
        order(1, ship_to={"province": " North "}, line_items=[line("A")]),
    )
    shop.deliver(
        "order_versions",
        order(2, ship_to={"district": "no province"}, line_items=[line("A")]),
    )
    for job in (fact_orders, fact_order_lines, dim_geography):
        shop.run(job)
    provinces = dict(shop.stored("dim_geography", "geography_key", "province"))
    for fact in ("fact_orders", "fact_order_lines"):
        assert [
            provinces[key] for _, key in shop.stored(fact, "order_id", "geography_key")
        ] == ["North", "Unknown"]


def test_attributed_facts_join_to_channel_and_team_dimensions(shop):
    mall_source = {
        "source_code": "mall",
        "source_name": "Mall",
        "mapping_tag": "mall",
        "channel_format": "Web",
    }
    shop.deliver("config_rows", {"order_source": mall_source})
    members = (
        "a@shop.example|red|2026-01-01|2026-05-31",
        "a@shop.example|blue|2026-06-01|",
    )
    shop.deliver(
        "sheet_rows", *sheet("team_members/1", "m", "Staff|Team|From|To", *members)
    )
    order_fields = {
        "seller_email": " A@shop.example",
        "line_items": [line("A"), line("B")],
    }
    shop.deliver(
        "order_versions",
        order(1, "2026-05-31 23:59", tags=["from mall"], **order_fields),
        order(2, "2026-06-01 00:00", source_code="gone", **order_fields),
        order(3, None, source_code="mall", **order_fields),
    )
    shop.run(order_channel_assignment)
    shop.run(team_sales_attribution)
    channels, teams = map(shop.warehouse.read, ("dim_channels", "dim_teams"))
    expected = [(1, "Mall", "RED"), (2, "Unknown", "BLUE"), (3, "Mall", "Unknown")]
    for job, rows_per_order in ((fact_orders, 1), (fact_order_lines, 2)):
        fact_df = shop.run(job, attributed=True)
        joined_df = fact_df.join(channels, "channel_key").join(teams, "team_key")
        assert tuples(joined_df, "order_id", "channel_name", "team") == sorted(
            expected * rows_per_order
        )
        assert tuples(fact_df.drop("channel_key", "team_key")) == tuples(shop.run(job))


def test_channel_dimension_expands_generic_source_per_branch(shop):
    counter_config = {
        "order_source": {
            "source_code": "counter",
            "source_name": "Counter",
            "per_branch": True,
        }
    }
    shop.deliver(
        "config_rows",
        counter_config,
        {"branch": {"branch_code": "B1", "branch_name": "Quay"}},
    )
    shop.run(order_channel_assignment)
    names = [name for (name,) in shop.stored("dim_channels", "channel_name") if name]
    assert names == ["Counter - Quay", "Counter - Unknown Location", "Unknown"]


def test_late_arriving_snapshot_recomputes_adjacent_transitions(shop):
    def make_snapshot(order_id: int, day: int, status: str) -> dict:
        return order(
            order_id,
            status=status,
            ingest_method="history_log",
            event_id=day,
            event_at=at(f"2026-06-0{day}"),
        )

    shop.deliver(
        "order_versions",
        make_snapshot(1, 1, "draft"),
        make_snapshot(1, 5, "completed"),
        make_snapshot(2, 1, "draft"),
    )
    shop.run(order_transitions)
    shop.deliver("order_versions", make_snapshot(1, 3, "completed"))
    assert tuples(
        shop.run(order_transitions),
        "order_id",
        "snapshot_seq",
        "transition",
        "days_since_prev",
    ) == [
        (1, 1, "created", None),
        (1, 2, "completed", 2),
        (2, 1, "created", None),
    ]


def test_head_count_includes_only_current_members(shop):
    rows = (
        "a@shop.example|red|2026-01-01|2026-06-16",
        "a@shop.example|blue|2026-06-17|",
        "b@shop.example|blue|2026-01-01|",
    )
    shop.deliver(
        "sheet_rows", *sheet("team_members/1", "m", "Staff|Team|From|To", *rows)
    )
    shop.run(team_sales_attribution)
    assert shop.stored("dim_teams", "team", "head_count") == [
        ("BLUE", 2),
        ("RED", 0),
        ("Unknown", None),
    ]


def test_date_and_time_dimensions(spark):
    days = build_date_dimension(spark).filter("date_key IN (19000101, 20260614)")
    assert tuples(days, "string(week_start)", "weekday", "is_weekend") == [
        ("1900-01-01", 1, False),
        ("2026-06-08", 0, True),
    ]
    minutes = build_time_dimension(spark).filter("time_key IN (459, 1659, 1700)")
    assert tuples(
        minutes, "time_key", "is_business_hour", "is_peak_hour", "day_period"
    ) == [
        (459, False, False, "Night"),
        (1659, True, True, "Afternoon"),
        (1700, False, True, "Evening"),
    ]


def test_delivery_time_uses_earliest_version_with_received_status(shop):
    def make_version(modified_on: str, *statuses: str) -> dict:
        shipment_fields = {"carrier": "post", "shipped_on": at("2026-06-01 23:59")}
        shipments = [
            {"tracking_code": code, "status": status, **shipment_fields}
            for code, status in zip(("T", None, "U"), statuses)
        ]
        return order(1, modified_on=at(modified_on), shipments=shipments)

    reverted_version = make_version("2026-06-05", "received", "received", "error")
    shop.deliver(
        "order_versions",
        reverted_version,
        make_version("2026-06-02 00:01", "received", "packed", "received"),
    )
    columns = ("shipment_pos", "days_to_deliver", "hours_to_deliver")
    assert tuples(shop.run(shipment_delivery_times), *columns) == [
        (1, 1, 1),
        (2, 4, 85),
    ]
    assert shop.stored("fact_shipment_deliveries", *columns)[2] == (3, None, None)
    assert shop.stored("carrier_delivery_hours") == [("post", 2, 2, 43.0)]
