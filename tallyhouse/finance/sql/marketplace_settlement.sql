WITH extras AS (
    SELECT order_code, sum(coalesce(infra_fee, 0) + coalesce(voucher_fee, 0))
        FILTER (row_kind = 'service_fee') AS charged,
        sum(adjustment_amount) FILTER (row_kind = 'adjustment') AS adjusted
    FROM current_payouts GROUP BY ALL
)
SELECT order_code, payout_date,
    coalesce(fixed_fee, 0) + coalesce(payment_fee, 0) + coalesce(affiliate_fee, 0) AS platform_fees,
    coalesce(charged, 0)::BIGINT AS service_fees, coalesce(vat_tax, 0) + coalesce(income_tax, 0) AS taxes,
    coalesce(shipping_net, 0) AS shipping, coalesce(adjusted, 0)::BIGINT AS adjustments, paid_amount AS settlement,
    paid_amount + adjustments AS settlement_adjusted
FROM current_payouts JOIN extras USING (order_code)
WHERE row_kind = 'order'
