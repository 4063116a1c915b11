"""Reviewed business settings: sources, branches, mappings, rules, budget and campaigns.

These rows are maintained by hand and do not grow with data volume. They are collected once per job, subject to a
row limit, and become literals or small tables in the query plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import broadcast

from tallyhouse.periods import Period

from .constants import create_small_df
from .schemas import SETTING_SECTION_SCHEMAS

MAX_SETTING_ROWS = 50_000


def get_validity_period(row: Row) -> Period:
    """Return the date range in which an effective-dated setting applies."""
    return Period(row.valid_from, row.valid_to)


def _first_row_by_key(rows: list[Row], key: str) -> dict[str, Row]:
    rows_by_key: dict[str, Row] = {}
    for row in rows:
        if row[key] is not None:
            rows_by_key.setdefault(row[key], row)
    return rows_by_key


class Settings:
    """Business settings ordered by `config_no`. For duplicate keys, the first row takes precedence."""

    def __init__(self, config_rows: DataFrame, max_rows: int = MAX_SETTING_ROWS):
        rows = config_rows.take(max_rows + 1)
        if len(rows) > max_rows:
            raise ValueError(
                f"config_rows holds over {max_rows} rows; data of that size belongs in a feed"
            )
        self.spark = config_rows.sparkSession
        self._rows = sorted(rows, key=lambda row: row.config_no)

    def rows(self, section: str) -> list[Row]:
        return [row[section] for row in self._rows if row[section] is not None]

    def table(self, section: str) -> DataFrame:
        """Return a section and its `config_no` as a DataFrame that is safe to broadcast."""
        rows = (
            {"config_no": row.config_no, **row[section].asDict()}
            for row in self._rows
            if row[section] is not None
        )
        return create_small_df(
            self.spark, rows, f"config_no BIGINT, {SETTING_SECTION_SCHEMAS[section]}"
        )

    def lookup_table(self, section: str, key: str) -> DataFrame:
        """Return a section deduplicated by key, with a broadcast hint. The row limit makes broadcasting safe."""
        rows = (
            row.asDict() for row in _first_row_by_key(self.rows(section), key).values()
        )
        return broadcast(
            create_small_df(self.spark, rows, SETTING_SECTION_SCHEMAS[section])
        )

    def mapping(self, list_name: str) -> dict[str, str | None]:
        """Return a named mapping, such as `brand` or `cash_line`."""
        entries = _first_row_by_key(
            [row for row in self.rows("mapping") if row.list_name == list_name],
            "from_text",
        )
        return {from_text: row.to_text for from_text, row in entries.items()}

    def mapping_table(self, list_name: str, key_col: str, value_col: str) -> DataFrame:
        """Return a mapping as a DataFrame with the given column names and each entry's position as `rule_no`."""
        entries = enumerate(self.mapping(list_name).items())
        rows = (
            {"rule_no": rule_no, key_col: from_text, value_col: to_text}
            for rule_no, (from_text, to_text) in entries
        )
        return create_small_df(
            self.spark, rows, f"rule_no INT, {key_col} STRING, {value_col} STRING"
        )

    @property
    def sources(self) -> dict[str, Row]:
        return _first_row_by_key(self.rows("order_source"), "source_code")

    @property
    def channel_formats(self) -> dict[str, str | None]:
        return {code: source.channel_format for code, source in self.sources.items()}

    @property
    def branch_names(self) -> dict[str, str | None]:
        return {
            code: row.branch_name
            for code, row in _first_row_by_key(
                self.rows("branch"), "branch_code"
            ).items()
        }

    @property
    def sku_aliases(self) -> dict[str, Row]:
        return _first_row_by_key(self.rows("sku_alias"), "sku")

    @property
    def regimens(self) -> dict[str, Row]:
        return _first_row_by_key(self.rows("regimen"), "sku")

    @property
    def campaigns(self) -> dict[str, Row]:
        return _first_row_by_key(self.rows("campaign"), "campaign")
