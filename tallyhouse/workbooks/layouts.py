"""Layout definitions for each type of sheet that has a header row."""

from __future__ import annotations

import json
from collections.abc import Mapping
from pathlib import Path
from typing import NamedTuple

from tallyhouse.functions.reading import read_date, read_number

from .sales_ledger import FOOTER_LABEL, HEADER_ROW
from .settlement import ADJUSTMENT_MARKER

CELL_PARSERS = {"text": str, "date": read_date, "number": read_number}
# Alternative headers seen in exports, mapped to their declared names.
HEADER_ALIASES = {"Processing fee": "Payment fee"}


class SheetLayout(NamedTuple):
    """Expected layout of the sheets in `folder`, optionally limited to those named `sheet`.

    `headers` lists the columns in order, typed as text unless suffixed with `:date` or `:number`. The header is in
    `header_row`, or directly after the first row whose first cell is `marker`. Rows starting with `footer` are skipped.
    """

    folder: str
    headers: str
    sheet: str | None = None
    header_row: int = 1
    marker: str | None = None
    footer: str | None = None

    @property
    def columns(self) -> dict[str, str]:
        """Mapping of header name to column type."""
        column_specs = (
            header.strip().partition(":") for header in self.headers.split(",")
        )
        columns = {name: column_type or "text" for name, _, column_type in column_specs}
        if unknown_types := set(columns.values()) - set(CELL_PARSERS):
            raise ValueError(
                f"a column is one of {sorted(CELL_PARSERS)}, not {sorted(unknown_types)}"
            )
        return columns


DEFAULT_LAYOUTS = {
    "settlement_income": SheetLayout(
        "settlement",
        "Row type, Order code, Payout date:date, Sku, Paid amount:number, Fixed fee:number, Payment fee:number, "
        "VAT:number",
        sheet="income",
        header_row=3,
    ),
    "settlement_service_fees": SheetLayout(
        "settlement",
        "Order code, Infra fee:number, Voucher fee:number",
        sheet="service_fees",
        header_row=2,
    ),
    "settlement_adjustments": SheetLayout(
        "settlement",
        "Order code, Date:date, Type, Amount:number",
        sheet="adjustments",
        marker=ADJUSTMENT_MARKER,
    ),
    "sales_ledger": SheetLayout(
        "sales_ledger",
        "Posting date:date, Voucher, Invoice, Product, Promo, Quantity:number, Revenue:number, Discount:number, "
        "Cost account, Cost:number",
        header_row=HEADER_ROW,
        footer=FOOTER_LABEL,
    ),
    "targets": SheetLayout(
        "targets",
        "Start:date, Cycle, Repeat until:date, Metric, Branch, Staff, Sku, Value:number",
    ),
    "team_members": SheetLayout("team_members", "Staff, Team, From:date, To:date"),
    "export_prices": SheetLayout(
        "export_prices", "Sku, From:date, Price:number, Price with VAT:number"
    ),
    "ad_spend": SheetLayout(
        "ad_spend",
        "Date, Category, Channel, Amount:number, Clicks:number, Impressions:number",
    ),
}


def read_layouts(path: str | None) -> Mapping[str, SheetLayout]:
    """Load layouts from a JSON file mapping each layout name to its fields, or return the defaults if `path` is None."""
    if path is None:
        return DEFAULT_LAYOUTS
    return {
        name: SheetLayout(**fields)
        for name, fields in json.loads(Path(path).read_text(encoding="utf-8")).items()
    }
