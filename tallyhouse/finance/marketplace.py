"""Marketplace fees and payouts. Charges are negative, as on the marketplace statements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.arithmetic import total
from tallyhouse.functions.expressions import cols
from tallyhouse.model.lake import Lake
from tallyhouse.quality.assertions import require_no_violations
from tallyhouse.sources.tables import Warehouse

IS_ORDER_ROW = "row_kind = 'order'"
PLATFORM_FEES = ("fixed_fee", "payment_fee", "affiliate_fee")
SERVICE_FEES = ("infra_fee", "voucher_fee")
TAXES = ("vat_tax", "income_tax")

# Each charge is summed only over the `row_kind` that reports it.
CHARGE_AGGREGATES = {
    **{
        name: total(name, IS_ORDER_ROW)
        for name in (*PLATFORM_FEES, *TAXES, "shipping_net")
    },
    **{name: total(name, "row_kind = 'service_fee'") for name in SERVICE_FEES},
}


def settlements(payouts: DataFrame) -> DataFrame:
    """Return one row per settled order. The payout is taken from the statement, never recomputed."""
    per_order = payouts.groupBy("order_code").agg(
        *cols(
            is_settled=f"bool_or({IS_ORDER_ROW})",
            payout_date=f"max(payout_date) FILTER (WHERE {IS_ORDER_ROW})",
            platform_fees=" + ".join(CHARGE_AGGREGATES[name] for name in PLATFORM_FEES),
            service_fees=" + ".join(CHARGE_AGGREGATES[name] for name in SERVICE_FEES),
            taxes=" + ".join(CHARGE_AGGREGATES[name] for name in TAXES),
            shipping=CHARGE_AGGREGATES["shipping_net"],
            adjustments=total("adjustment_amount", "row_kind = 'adjustment'"),
            settlement=f"max(paid_amount) FILTER (WHERE {IS_ORDER_ROW})",
        )
    )
    settled = per_order.filter("is_settled")
    return settled.selectExpr(
        "* EXCEPT (is_settled)", "settlement + adjustments AS settlement_adjusted"
    )


def marketplace_settlement(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate fees, taxes, adjustments and payout per order; publish only if settlements match the paid amounts."""
    payouts = Lake(spark, data_dir).payouts

    def validate_settlements(fees: DataFrame) -> None:
        paid_amounts = payouts.filter(IS_ORDER_ROW).select("order_code", "paid_amount")
        comparison = paid_amounts.join(
            fees.select("order_code", "settlement"), "order_code", "full"
        )
        require_no_violations(
            comparison.filter("NOT settlement <=> paid_amount"),
            "settlements equal to the amounts paid out",
        )

    return Warehouse(spark, out_dir).publish(
        "marketplace_fees", settlements(payouts), validate_settlements
    )
