WITH by_code AS (
    SELECT order_code, 'cogs' AS cost_type, 'COGS' AS category, sum(coalesce(stock_cost, ledger_cost)) AS amount
    FROM cogs_reconciliation WHERE coalesce(stock_cost, ledger_cost) > 0 GROUP BY ALL
    UNION ALL
    SELECT order_code, 'promo_goods', 'PROMO_GOODS', sum(promo_cost) FROM cogs_reconciliation GROUP BY ALL
    UNION ALL
    SELECT order_code, charge,
        CASE WHEN charge LIKE '%fee' THEN 'PLATFORM_FEE' WHEN charge LIKE '%tax' THEN 'TAX' ELSE 'SHIPPING' END,
        abs(charged)
    FROM current_payouts UNPIVOT (
        charged FOR charge IN (fixed_fee, payment_fee, affiliate_fee, infra_fee, voucher_fee, vat_tax, income_tax,
            shipping_net)
    )
    WHERE row_kind = if(charge IN ('infra_fee', 'voucher_fee'), 'service_fee', 'order')
), every_cost AS (
    SELECT order_id, cost_type, category, amount::DOUBLE AS amount, false AS is_estimated
    FROM by_code JOIN named_orders USING (order_code)
    UNION ALL
    SELECT order_id, 'discount', 'DISCOUNT', discount_amount, false FROM order_discount_classes
    UNION ALL
    SELECT order_id, 'overhead_' || pool, 'OVERHEAD', sum(amount), is_estimated FROM overhead_allocation GROUP BY ALL
)
SELECT * FROM every_cost WHERE amount <> 0
