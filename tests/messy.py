"""Synthetic feeds that are far dirtier than production data, including deliberately corrupted messages and cells.

Values are drawn from small pools, so duplicate keys and sort ties are common. Nullable values are often null,
including nested fields and array elements, and the data is skewed towards one customer and one SKU.
"""

from __future__ import annotations

import json
import random
from collections.abc import Callable
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

from .shop import Shop, at, listed

SKUS = ["SK-1"] * 5 + [
    "SK-2",
    "SK-3",
    "SK-1-PK",
    "RL-2",
    "RL-9",
    "RL-2-PK",
    " sk-3 ",
    *(f"SK-{n}" for n in range(4, 14)),
]
BRANCHES = ["B01", "B02", "B99"]
STAFF = [
    "an@shop.example",
    " An@Shop.example ",
    "bo@shop.example",
    "cy@shop.example",
    " ",
]
PHONES = [
    "0900000001",
    "+84 900 000 001",
    "84900000002",
    "8490",
    "09****01",
    "",
    "none",
    *map(str, range(700, 740)),
]
ACCOUNTS = [
    "1111",
    "1121",
    "112",
    "131",
    "3311",
    "333",
    "64211",
    "64212",
    "64214",
    "6422",
    "6429",
    "911",
]
AMOUNTS = [
    0,
    0,
    100_000,
    100_000,
    250_000,
    Decimal("333333.33"),
    1_000_000,
    6_000_000,
    -50_000,
]
SOURCES = [
    ("counter", "Counter", "Retail", True, None),
    ("mall", "Mall", "Marketplace", False, "shop:mall"),
    ("outlet", "Mall", "Marketplace", True, "shop:"),
    ("dealer", "Dealers", "B2B", None, None),
    ("export", "Export", "CrossBorder", False, None),
    ("misc", "Misc", None, False, None),
    ("counter", "Shadowed", "System", False, "gift"),
]
LABEL_RULES = [
    (
        "product",
        "customer_type",
        "trade",
        10,
        "WHOLESALE",
        "group_code",
        "like",
        "%WHOLESALE%",
        None,
        True,
    ),
    ("product", "customer_type", "rest", None, "RETAIL", None, None, None, None, None),
    (
        "tenant",
        "customer_type",
        "resale",
        20,
        "RESELLER",
        "tags",
        "has",
        "reseller",
        None,
        True,
    ),
    (
        "tenant",
        "customer_type",
        "resale",
        20,
        "RESELLER",
        "group_code",
        "starts_with",
        "RETAIL",
        None,
        True,
    ),
    (
        "tenant",
        "customer_type",
        "abroad",
        20,
        "ABROAD",
        "sources",
        "has",
        "export",
        None,
        True,
    ),
    (
        "tenant",
        "customer_type",
        "abroad",
        20,
        "ABROAD",
        "group_code",
        "not_in",
        "RETAIL|KOL",
        None,
        True,
    ),
    (
        "product",
        "care_level",
        "high",
        10,
        "HIGH",
        "loyalty_points",
        "between",
        "600",
        None,
        True,
    ),
    (
        "product",
        "care_level",
        "mid",
        20,
        "MEDIUM",
        "loyalty_points",
        "between",
        "200",
        "600",
        True,
    ),
    (
        "product",
        "care_level",
        "mid",
        20,
        "MEDIUM",
        "status",
        "eq",
        "active",
        None,
        True,
    ),
    (
        "product",
        "care_level",
        "club",
        20,
        "MEDIUM",
        "group_code",
        "contains",
        "CLUB",
        None,
        True,
    ),
    (
        "product",
        "care_level",
        "mute",
        40,
        "LOW",
        "email",
        "is_null",
        "true",
        None,
        True,
    ),
    ("product", "care_level", "rest", 99, "LOW", None, None, None, None, True),
    ("tenant", "care_level", "rest", None, None, None, None, None, None, False),
    (
        "tenant",
        "care_level",
        "home",
        50,
        "HOUSEHOLD",
        "email",
        "regex",
        "^u[0-9]@",
        None,
        True,
    ),
    (
        "tenant",
        "care_level",
        "home",
        50,
        "HOUSEHOLD",
        "group_code",
        "in",
        "RETAIL|KOL",
        None,
        True,
    ),
]
TARGETING_RULES = [
    {"order_count": 2, "recency_days": {"lte": 45}},
    {"recency_days": {"gt": 10}, "customer_type": "RETAIL"},
    {"lifetime_value": {"gte": 1_000_000}, "group_code": {"not_in": ["KOL", "RETAIL"]}},
    {"group_code": ["RETAIL_CLUB", "it's"], "order_count": {"gte": 0, "lt": 4}},
    {},
]


def _make_settings_section(name: str, fields: str, rows: list[tuple]) -> list[dict]:
    return [{name: dict(zip(fields.split(), row))} for row in rows]


class MessyFeeds:
    def __init__(self, seed: int):
        self._random = random.Random(seed)

    def fill(self, shop: Shop) -> None:
        feed_specs = {
            "order_versions": (self.order_version, 1500),
            "customer_versions": (self.customer_version, 260),
            "product_versions": (self.product_version, 150),
            "invoice_lines": (self.invoice_line, 500),
            "payout_rows": (self.payout_row, 500),
            "journal_lines": (self.journal_line, 400),
            "entity_log": (self.entity_row, 900),
            "crm_records": (self.crm_record, 900),
        }
        for feed, (factory, count) in feed_specs.items():
            for _ in range(2):
                shop.deliver(feed, *(factory() for _ in range(count // 2)))
        moves = list(
            {
                (move["move_hash"], move["loaded_at"]): move
                for move in self.many(self.move, 700)
            }.values()
        )
        messages = [self.message(msg_id) for msg_id in range(400)]
        shop.deliver("stock_moves", *moves, *moves[::7])
        shop.deliver("inbound_messages", *messages, *messages[::7])
        shop.deliver(
            "sheet_rows",
            *(row for file_no in range(4) for row in self.workbooks(file_no)),
        )
        shop.deliver("config_rows", *self.settings())
        shop.deliver("scoped_targets", *map(self.scoped_target, range(400)))

    def pick(self, *values):
        return self._random.choice(values)

    def maybe(self, *values):
        return None if self._random.random() < 0.07 else self.pick(*values)

    def nullable(self, **fields) -> dict:
        return {name: self.maybe(*pool) for name, pool in fields.items()}

    def many(self, factory: Callable, count: int) -> list:
        return [factory() for _ in range(count)]

    def some(self, factory: Callable, max_length: int = 3) -> list | None:
        return self.maybe(
            self.many(
                lambda: self.maybe(factory()), self._random.randint(0, max_length)
            )
        )

    def instant(self, max_days_ago: int | None = None) -> datetime:
        """Return a random timestamp, usually recent, sometimes slightly in the future, and often at local midnight."""
        days_ago = self._random.randint(-1, max_days_ago or self.pick(15, 70, 200, 900))
        return (
            at("2026-06-17 00:00")
            - timedelta(days_ago)
            + timedelta(minutes=self.pick(0, 0, 359, 360, 725, 1439))
        )

    def code(self) -> str:
        return f"SO{self._random.randint(1, 420)}"

    def customer_id(self) -> int:
        return self.pick(1, *self.many(lambda: self._random.randint(2, 140), 4))

    def version(self, *extra_methods: str) -> dict:
        method = self.pick("webhook", "history_log", "batch_sync", *extra_methods)
        return {
            "ingest_method": method,
            "loaded_at": self.instant(30),
            "modified_on": self.maybe(self.instant(1)),
        }

    def place(self) -> dict:
        provinces = ["North", " North ", "north", "", "Unknown", "Sơn"]
        return self.nullable(
            province=provinces,
            district=["D1", " D1", ""],
            ward=["W"],
            country=["Far", ""],
        )

    def order_version(self) -> dict:
        def make_line_item() -> dict:
            numeric_pools = {
                "quantity": [1, 1, 2, 3, 0, -1],
                "price": AMOUNTS,
                "discount": [0, 1000, 25_000],
                "amount": AMOUNTS,
            }
            return self.nullable(line_id=range(12), sku=SKUS, **numeric_pools)

        def make_discount() -> dict:
            reasons = ["Voucher: X", "ƯU ĐÃI", "", "sample", " sample", "haggled"]
            return self.nullable(
                reason=reasons, rate=[5.0, 20.0, 40.0, 100.0], amount=AMOUNTS
            )

        def make_shipment() -> dict:
            codes = [self.code(), f"t{self.code()}", "7"]
            statuses = ["received", "packed", "lost"]
            return self.nullable(
                tracking_code=codes,
                carrier="AB",
                status=statuses,
                shipped_on=[self.instant(9)],
            )

        return self.version("history_log") | {
            "order_id": self._random.randint(1, 700),
            "event_at": self.instant(2),
            "tags": self.some(
                lambda: self.pick(
                    "gift", ' "gift" ', "x shop:mall", "shop:b", "", "re\nrder", "Gift"
                )
            ),
            "line_items": self.some(make_line_item, 4),
            "discounts": self.some(make_discount),
            "payments": self.some(
                lambda: self.nullable(
                    pay_method=["cod", "card"], status=["paid", "x"], amount=AMOUNTS
                )
            ),
            "shipments": self.some(make_shipment),
            **self.nullable(
                event_id=range(4),
                created_on=[self.instant()],
                completed_on=[self.instant(9)],
                order_code=[self.code()],
                status=["completed"] * 5
                + ["finalized", "draft", "cancelled", "archived", "Voided", ""],
                payment_status=["paid", "unpaid", "partial", "refunded", "pending", ""],
                fulfillment_status=["unshipped", "shipped", "partial", "restocked"],
                packed_status=["packed", "unpacked"],
                received_status=["received", "no"],
                customer_id=[self.customer_id()],
                source_code=["web", "web", "gone", *(source[0] for source in SOURCES)],
                branch_code=BRANCHES,
                seller_email=STAFF,
                total=AMOUNTS,
                total_discount=AMOUNTS,
                total_tax=[0, 10_000, Decimal("9090.91")],
                coupon_code=["V0", "V1", "v1", "Unknown", None],
                ship_to=[self.place()],
                bill_to=[self.place()],
            ),
        }

    def customer_version(self) -> dict:
        return self.version() | {
            "customer_id": self._random.randint(1, 130),
            "tags": self.some(lambda: self.pick("reseller", "new")),
            "addresses": self.some(self.place),
            "contacts": self.some(
                lambda: self.nullable(full_name=["Bo"], phone=PHONES)
            ),
            "notes": self.some(lambda: "likes tea"),
            **self.nullable(
                created_on=[self.instant(), at("2025-01-01")],
                customer_code=[f"CU{self.customer_id()}"] * 5 + [" ", " Cu1 "],
                full_name=["Đỗ Thị-Ánh", "Dỗ anh ANH", "", "O'Neil 2nd"],
                phone=[*PHONES, *map(str, range(800, 900))],
                email=[f"u{self.customer_id()}@mail.example", " U2@mail.example", " "],
                group_code=["RETAIL"] * 4
                + ["RETAIL_CLUB"] * 3
                + [
                    "PARTNER_WHOLESALE",
                    "KOL",
                    "CROSSBORDER",
                    "partner",
                ],
                status=["active", "closed"],
                loyalty_points=[0, 199, 200, 599, 600],
            ),
        }

    def product_version(self) -> dict:
        def make_price() -> dict:
            return self.nullable(
                price_list=["COST", "SHOP"],
                price=[0, 40, 40, 40, 50],
                price_incl_tax=[44],
            )

        def make_stock_level() -> dict:
            level_pools = dict.fromkeys(
                ("on_hand", "reserved", "min_qty", "max_qty"), [-2, 0, 5, 14, 90, 400]
            )
            return self.nullable(branch_code=BRANCHES, unit_cost=AMOUNTS, **level_pools)

        def make_variant() -> dict:
            fields = self.nullable(
                sku=[*SKUS, "DEAD-1", "DEAD-2", "DEAD-3"],
                pack_root_sku=[None, None, "SK-1", "RL-2"],
                pack_quantity=[3],
            )
            return fields | {
                "prices": self.some(make_price),
                "stock": self.some(make_stock_level),
            }

        return self.version("daily_capture", "daily_capture", "daily_capture") | {
            "product_id": self._random.randint(1, 25),
            "observed_at": self.instant(3),
            "variants": self.some(make_variant),
            **self.nullable(
                product_name=["Tea", "Cup"],
                brand=["ACME", " acme", "Zed", " "],
                category=["Food", "Packaging"],
            ),
        }

    def move(self) -> dict:
        numeric_pools = dict.fromkeys(
            ("import_quantity", "export_quantity", "onhand", "unit_cost"),
            [0.0, 1.0, 2.5, -1.0],
        )
        return {
            "move_hash": f"h{self._random.randint(1, 500)}",
            "loaded_at": self.instant(1),
            "issued_at": self.instant(self.pick(3, 90)),
            **self.nullable(
                document_code=[self.code()],
                trans_type=[301, 301, 350, 200],
                sku=SKUS,
                **numeric_pools,
            ),
            **self.nullable(
                branch_code=BRANCHES, cost_amount=[0.0, 55_000.0, 70_000.5, -100.0]
            ),
        }

    def landed(self) -> dict:
        return {
            "source_file": self.pick("a.xlsx", "b.xlsx"),
            "ingested_at": self.instant(1),
        }

    def invoice_line(self) -> dict:
        amount_pools = dict.fromkeys(
            ("revenue_gross", "discount_amount", "cogs_amount"),
            [0, 50_000, 90_000, -10],
        )
        return self.landed() | {
            "voucher_no": self.code(),
            "line_no": self.pick(1, 2),
            "is_promo": self.pick(False, False, True),
            **self.nullable(
                posting_date=[self.instant().date()],
                product_code=[*SKUS, "SVC-1"],
                quantity=[1, 2, 0, -1],
            ),
            **self.nullable(
                cogs_account=["632", "6321", "64214", "156"], **amount_pools
            ),
        }

    def payout_row(self) -> dict:
        charge_columns = "shipping_net fixed_fee payment_fee affiliate_fee vat_tax income_tax infra_fee voucher_fee"
        return self.landed() | {
            "order_code": self.pick("SO1", self.code(), self.code()),
            "row_kind": self.pick("order", "order", "service_fee", "adjustment"),
            **self.nullable(
                **dict.fromkeys(charge_columns.split(), [0, -1000, -2500, 300])
            ),
            **self.nullable(payout_date=[date(2026, 5, 1)], paid_amount=[0, 90_000]),
            **self.nullable(adjustment_type=["lost", "fee"], adjustment_amount=[-5, 7]),
        }

    def journal_line(self) -> dict:
        balance_pools = dict.fromkeys(
            ("debit_balance", "credit_balance", "opening_balance"), [0, 0, 5000, 90_000]
        )
        return self.landed() | {
            "account": self.pick(*ACCOUNTS),
            "posting_date": date(2026, self.pick(1, 2, 4, 5, 6), self.pick(1, 28)),
            "debit": self.pick(0, 700, 9000, -5),
            "credit": self.pick(0, 0, 400),
            **self.nullable(
                voucher_no=["J1", "J2"], offset_account=ACCOUNTS, **balance_pools
            ),
        }

    def json_time(self) -> str | None:
        timestamp = self.instant(20)
        return self.maybe(
            *[timestamp.isoformat(), f"{timestamp.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"]
            * 4,
            "soon",
            "",
        )

    def json_number(self) -> int | str | None:
        return self.maybe(0, 3, 40, "12", 1000, -2, "n/a", "1.000.000đ")

    def json_object(self, **fields) -> dict:
        sampled_fields = [
            field for field in fields.items() if self._random.random() > 0.05
        ]
        return dict(self._random.sample(sampled_fields, len(sampled_fields)))

    def message(self, msg_id: int) -> dict:
        def make_record() -> dict:
            return self.json_object(
                id=self.maybe(*range(15), "3", "0", ""),
                status=self.maybe("draft", "completed"),
                total=self.json_number(),
                total_tax=self.pick(1.25, "0.5", self.json_number()),
                created_on=self.json_time(),
                modified_on=self.json_time(),
                line_items=self.maybe(
                    [{"sku": "SK-1", "quantity": self.json_number()}]
                    * self.pick(0, 1, 2)
                ),
                variants=self.some(
                    lambda: self.json_object(
                        sku=self.maybe(*SKUS), on_hand=self.json_number()
                    )
                ),
            )

        def make_chat_event() -> dict:
            participants = self.nullable(
                sender=[{"id": "page"}, {"id": "u1"}, {}],
                recipient=[{"id": "u1"}, {"id": "u2"}],
            )
            content = self.nullable(
                mid=["", *map(str, range(40))],
                text=[" hi ", "", "chào 🙂"],
                is_echo=[True, False],
            )
            sent_at = self.maybe(1_780_000_000_123, "1780000000999", 1, 0, -4)
            return self.json_object(
                **participants,
                timestamp=sent_at,
                message=self.maybe(content, content, content, "read"),
            )

        subject_types = ["order", " Order ", "customer_address", "policy", " "]
        bodies_by_feed = {
            "pos_webhook": {
                "action": self.maybe("update"),
                "payload": self.maybe(*self.many(make_record, 6), [make_record()], "x"),
            },
            "pos_page": {"records": self.some(make_record)},
            "pos_audit": self.nullable(
                subject_type=subject_types,
                subject_id=[0, 1, "1", 2],
                uri=["/c/1/addresses.json", "/"],
            ),
            "catalog_page": {
                "run": self.maybe(*"abcdefgh"),
                "total": self.maybe(0, 5, "7"),
                "records": self.some(make_record),
            },
            "chat_webhook": {
                "entry": self.some(
                    lambda: self.json_object(
                        id="page", messaging=self.some(make_chat_event)
                    )
                )
            },
        }
        feed = self.pick("pos_webhook", *bodies_by_feed)
        text = json.dumps(
            self.json_object(**bodies_by_feed[feed]),
            ensure_ascii=self.pick(True, False),
        )
        body = self.maybe(
            *[text] * 20,
            f" {text}\n",
            text[:-1],
            f"{text} x",
            f"{text},{text}",
            f"[{text}]",
            "",
            "null",
        )
        entity_type = self.maybe(
            "order", "Orders", "CUSTOMERS", " order", "", "Đơn/hàng"
        )
        return {
            "msg_id": msg_id,
            "feed": feed,
            "entity_type": entity_type,
            "received_at": self.instant(20),
            "body": body,
        }

    def entity_row(self) -> dict:
        timestamps = {
            name: self.json_time()
            for name in ("modified_on", "created_on", "issued_on", "occurred_at")
        }
        numeric_fields = (
            "total_amount total_quantity spend impressions clicks rows_written orders"
        )
        payload = self.json_object(
            **timestamps,
            **{name: self.json_number() for name in numeric_fields.split()},
            **self.nullable(
                order_code=[self.code()],
                reason=["late", "Late", "broken"],
                campaign=["c0", "c1", "c2", "x"],
            ),
            **self.nullable(
                buyer_code=[f"CU{self.customer_id()}"],
                is_gift=[False, False, True],
                phone=PHONES,
            ),
            **self.nullable(
                chat_uid=["chat", " "],
                ad=["1", "2", "x"],
                ad_set=["1", "2", "x"],
                ad_campaign=["Spring"],
            ),
            **self.nullable(
                day=[str(self.instant(9).date()), "soon"], asset="abcdefghijkl"
            ),
            **self.nullable(cursor_before=["1"], cursor_after=["1", "2", "2", "2"]),
            status=self.maybe(
                *["success"] * 4,
                "skipped",
                "failed",
                "returned",
                "returned",
                "cancelled",
            ),
        )
        entity_types = "order_return order_return purchase_order stock_adjustment scan optin optin ad_insight ad ad_set"
        entity_type = self.pick(
            *entity_types.split(), "ingest_run", "ingest_run", "source_count"
        )
        return self.version() | {
            "entity_type": entity_type,
            "entity_id": str(
                self._random.randint(1, 5 if entity_type in ("ad", "ad_set") else 90)
            ),
            "event_at": self.instant(5),
            "payload": self.pick(*[json.dumps(payload)] * 15, "{", "[]"),
        }

    def crm_record(self) -> dict:
        statuses_by_kind = {
            "activity": [None],
            "task": ["open", "doing", "done", "cancelled"],
            "note": ["team", "private", "deleted"],
            "tag": [None],
            "consent": ["granted", "denied"],
            "snooze": ["dismissed", "snoozed", "snoozed", "snoozed"],
            "merge": [None],
        }
        kind = self.pick(*statuses_by_kind, "activity", "task", "tag")
        return {
            "kind": kind,
            "item_id": self._random.randint(1, 20 if kind == "snooze" else 110),
            "created_at": self.instant(9),
            "updated_at": self.instant(30),
            "action_types": self.some(lambda: self.pick("CALL_NOW", "WIN_BACK")),
            **self.nullable(
                customer_id=[self.customer_id()],
                into_customer_id=[self.customer_id()],
                staff_email=STAFF,
            ),
            **self.nullable(
                status=statuses_by_kind[kind],
                origin=["claim", "manual", "sync", "user"],
                channel=["call", "chat"],
            ),
            **self.nullable(
                outcome=["answered", "refused", "busy"],
                duration_s=[59, 60],
                task_id=range(60),
            ),
            **self.nullable(
                order_ref=[
                    f" {self.code().lower()} ",
                    f"T{self.code()}",
                    "7",
                    "12",
                    " ",
                ],
                priority=range(4),
            ),
            **self.nullable(
                due_at=[self.instant(1)],
                completed_at=[self.instant(9)],
                body=["called back", " "],
            ),
            "tag": self.maybe("vip", "risk", "club", "Club", "trade"),
        }

    def scoped_target(self, target_id: int) -> dict:
        start = self.instant().date()
        metric = self.pick("gmv", "orders", "net_revenue", "profit", " Profit", "fun")
        pools = {
            "branch": BRANCHES,
            "staff": STAFF,
            "sku": SKUS,
            "team": "rG?",
            "channel": ["Mall", " dealers "],
        }
        scopes = {
            scope: self.maybe("ALL", "ALL", " ", self.pick(*pool))
            for scope, pool in pools.items()
        }
        cycle = {
            "cycle_start": start,
            "cycle_end": start + timedelta(self.pick(-1, 0, 6, 30, 365)),
        }
        return {
            "target_id": target_id,
            "metric": metric,
            "target_value": self.maybe(0, 5, 10**6),
            **cycle,
            **scopes,
        }

    def workbooks(self, file_no: int) -> list[dict]:
        dates = [
            *(str(self.instant().date()) for _ in range(9)),
            "2026-01-31",
            " 2026-06-01 ",
            "2026-02-30",
            "1/6",
            "",
        ]
        amounts = ["1.200 ₫", "-3,000", "500", "500", "7000", "0", "-", "9" * 19]
        codes = [f"SO{n}" for n in range(1, 20)]
        settlement_pools = {
            "Order code": codes,
            "Row type": ["Order", "Sku", "order"],
            "Payout date": dates,
            "Sku": SKUS,
        }
        amount_columns = [
            "Paid amount",
            "Fixed fee",
            "Payment fee",
            "Processing fee",
            "VAT",
        ]
        ledger_pools = {
            "Posting date": dates,
            "Voucher": codes,
            "Invoice": ["12", "123456789", "A-1"],
            "Product": SKUS,
        }
        cycle_pools = {
            "Cycle": ["Monthly"] * 5
            + ["weekly", "daily", "quarterly", "yearly", "often"],
            "Metric": ["GMV", "fun"],
        }
        scope_pools = {
            "Branch": BRANCHES,
            "Staff": ["", "", "an"],
            "Sku": [" "],
            "Value": amounts,
        }
        spend_dates = ["1/6", "05/05/2026", "31/4/2026", "20/4", "3/6/26", "2026-06-01"]
        sheets = {
            ("settlement", "income"): [
                [],
                [],
                *self.table(settlement_pools | dict.fromkeys(amount_columns, amounts)),
            ],
            ("settlement", "service_fees"): [
                [],
                *self.table(
                    {"Order code": codes, "Infra fee": amounts, "Voucher fee": amounts}
                ),
            ],
            ("settlement", "adjustments"): [
                *[["Summary"]] * file_no,
                [" Adjustment details"],
                *self.table(
                    {
                        "Order code": codes,
                        "Date": dates[-4:],
                        "Type": ["lost"],
                        "Amount": amounts,
                    }
                ),
            ],
            ("sales_ledger", "one"): [
                [],
                [],
                [],
                *self.table(ledger_pools | dict.fromkeys(["Revenue", "Cost"], amounts)),
            ],
            ("sales_ledger", "two"): [
                *([], [], []),
                *self.table(
                    ledger_pools
                    | {
                        "Promo": ["x", " "],
                        **dict.fromkeys(["Quantity", "Revenue", "Cost"], amounts),
                    }
                ),
            ],
            ("account_ledger", f"sổ {file_no % 2}"): self.account_report(
                dates[-5:], amounts
            ),
            ("budget", "plan"): self.budget_matrix(amounts, is_valid=file_no == 1),
            ("targets", "t"): self.table(
                {
                    "Start": dates,
                    "Repeat until": [*dates[-5:], "2026-12-31"],
                    **cycle_pools,
                    **scope_pools,
                }
            ),
            ("team_members", "m"): self.table(
                {
                    "Staff": [*STAFF, "a b@c.d", "a@b"],
                    "Team": "rRg ",
                    "From": dates,
                    "To": dates,
                }
            ),
            ("export_prices", "p"): self.table(
                {
                    "Sku": SKUS,
                    "From": dates,
                    "Price": amounts,
                    "Price with VAT": amounts,
                }
            ),
            ("ad_spend", "s"): self.table(
                {
                    "Date": spend_dates,
                    "Category": ["Ads", "ads"],
                    "Channel": ["Mall", "Counter", "Shadowed"],
                }
                | dict.fromkeys(["Amount", "Clicks", "Impressions"], amounts)
            ),
        }
        return [
            {
                "source_file": f"{folder}/{file_no}.xlsx",
                "sheet": sheet_name,
                "row_no": row_no,
                "cells": cells,
            }
            for (folder, sheet_name), rows in sheets.items()
            for row_no, cells in enumerate(rows, 1)
        ]

    def table(self, pools: dict) -> list[list]:
        """Return a shuffled header and data rows. Columns may be missing or duplicated, and rows may be truncated."""
        headers = [*self.json_object(**pools), self.pick(*pools)]
        rows = self.many(
            lambda: [self.maybe(*pools[name]) for name in headers][
                : self.pick(*[99] * 9, 2)
            ],
            30,
        )
        return [[f"{name} " for name in headers], *rows]

    def account_report(self, dates: list[str], amounts: list[str]) -> list[list]:
        rows = [[], [], [], [], ["2026-06-01", "before any section"]]
        for account in self.many(
            lambda: self.pick("642", "6421", "64211", "64212", "6422", "112", "1121"), 7
        ):
            opening_row = [
                None,
                None,
                "Opening balance",
                None,
                None,
                None,
                self.pick(*amounts),
                self.maybe(*amounts),
            ]
            entries = self.many(
                lambda: [
                    self.pick(*dates),
                    "J",
                    "",
                    "331",
                    self.pick("0", "100"),
                    self.maybe(*amounts),
                ],
                2,
            )
            subtotal_row = [None, None, "Subtotal", None, self.maybe("100")]
            rows += [
                [f"Account: {account}"],
                *self._random.sample([opening_row, subtotal_row, *entries], 3),
            ]
        return rows

    def budget_matrix(self, amounts: list[str], is_valid: bool) -> list[list]:
        items = [
            ("131  Receipts", "inflow", "recurring"),
            ("642 Costs", "outflow", "recurring"),
        ]
        items += [
            ("9 lives", "outflow", "reserve"),
            ("HEADING", None, None),
            ("Taxes", "outflow", "recurring"),
        ] * 2
        invalid_items = [
            ("6421 Selling", "outflow", "recurring"),
            ("777 What", "inflow", "recurring"),
            ("Fair", None, "one_off"),
        ]
        rows = [*items, *([] if is_valid else [self.pick(*invalid_items)])]
        month_header = [
            *[None] * 7,
            "2026-05",
            None,
            "2026-06",
            None,
            "2026-07",
            None,
            "later",
            None,
        ]
        return [
            month_header,
            [],
            *(
                [
                    name,
                    "",
                    *attrs,
                    "",
                    "",
                    "",
                    *self.many(lambda: self.maybe(*amounts), 8),
                ]
                for name, *attrs in rows
            ),
        ]

    def settings(self) -> list[dict]:
        april, may = date(2026, 4, 1), date(2026, 5, 1)
        items = [
            ("Receipts", "131", "inflow", "recurring", None, None),
            ("Costs", "642", "outflow", "recurring", None, None),
            ("Selling", "6421", "outflow", "recurring", None, None),
            ("Taxes", None, "outflow", "recurring", None, None),
            ("Van", None, "outflow", "reserve", 90_000, date(2027, 1, 1)),
            ("Now", None, "outflow", "reserve", 10, date(2026, 9, 1)),
            ("Fair", None, "outflow", "one_off", 500, date(2026, 7, 1)),
        ]
        budget = [
            (*item, date(2026, month, 1), self.maybe(0, 900, 4000))
            for item in items
            for month in (4, 5, 5, 7, 9)
        ]
        overhead = [
            ("642", "keep_other", "admin", "order_count", may, None),
            ("6421", "keep_selling", "selling", "net_revenue", None, april),
            ("64211", "keep_packing", "handling", "order_count", None, None),
            ("64214", "drop_promo", None, None, None, None),
            ("6422", "keep_admin", "admin", "net_revenue", None, None),
            ("6422", "drop_shadowed", None, None, None, None),
        ]
        cash_policy = [
            (2, "Costs", "from_plan", None, None, None),
            (1, "Cushion", "fill_to_target", 20_000, None, None),
            (2, "Loan", "fixed", 30_000, april, may),
            (3, "Growth", "pct_remaining", 25, None, None),
            (3, "Nothing", "fixed", None, None, None),
            (None, "Free", "remainder", None, None, None),
        ]
        campaigns = [
            (
                f"c{n % 5}",
                self.maybe(1, 2),
                n != 2,
                self.pick(None, may),
                self.pick(None, None, may),
                f"V{n % 2}",
                rule,
            )
            for n, rule in enumerate(map(json.dumps, [*TARGETING_RULES, {}]))
        ]
        return [
            {},
            *_make_settings_section(
                "order_source",
                "source_code source_name channel_format per_branch mapping_tag",
                SOURCES,
            ),
            *_make_settings_section(
                "branch",
                "branch_code branch_name",
                [("B01", "Quay"), ("B02", "Mill"), ("B01", "Old"), ("B03", "New")],
            ),
            *_make_settings_section(
                "label_rule",
                "layer topic rule_id priority label feature op operand operand_to enabled",
                LABEL_RULES,
            ),
            *_make_settings_section(
                "regimen",
                "sku days_per_unit buffer lead_days journey",
                [("SK-1", 2, 1.25, 9, True), ("SK-2", 9, 1.5, 5, None)],
            ),
            *_make_settings_section(
                "sku_alias",
                "sku base_sku units",
                [("SK-1-PK", "SK-2", 4), ("SK-1-PK", "SK-3", 9)],
            ),
            *_make_settings_section(
                "overhead_class",
                "account treatment pool base_metric valid_from valid_to",
                overhead,
            ),
            *_make_settings_section(
                "budget",
                "line_name account direction item_type goal goal_month plan_month planned",
                budget,
            ),
            *_make_settings_section(
                "cash_policy",
                "priority fund rule_type amount valid_from valid_to",
                cash_policy,
            ),
            *_make_settings_section(
                "campaign",
                "campaign priority is_active valid_from valid_to voucher_code targeting",
                campaigns,
            ),
            *listed("brand", {"acme": "Acme"}),
            *listed("region", {"North": "N", "Sơn": "S"}),
            *listed(
                "discount_type",
                {
                    "voucher:%": "voucher",
                    "sample": "sampling",
                    "%ưu đãi%": "campaign",
                    "%e": "employee",
                },
            ),
            *listed(
                "tag_category",
                {
                    "gift": "gift",
                    "shop:%": "shop",
                    "re_rder": "retention",
                    "%f%": "other",
                },
            ),
            *listed("spend_category", {"Ads": "ADS"}),
            *listed("group_tag", {"RETAIL_CLUB": "club", "KOL": "trade"}),
            *listed("tag_merge", {"Club": "club", "club": "members"}),
            *listed("label_std", {"RESELLER": "WHOLESALE"}),
            *listed(
                "account_name",
                {
                    "11": "Cash",
                    "112": "Bank",
                    "131": "Buyers",
                    "642": "Costs",
                    "6421": "Selling",
                },
            ),
            *listed(
                "cash_line",
                {
                    "11": "Transfers",
                    "33": "Payables",
                    "333": "Taxes",
                    "642": "Costs",
                    "131": "Receipts",
                },
            ),
        ]
