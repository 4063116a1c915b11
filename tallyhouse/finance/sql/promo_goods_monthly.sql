WITH costs AS (
    SELECT order_month AS period_month, promo_cost, NULL AS booked
    FROM cogs_reconciliation JOIN named_orders USING (order_code) WHERE promo_cost IS NOT NULL
    UNION ALL
    SELECT date_trunc('month', posting_date)::DATE, NULL, cogs_amount FROM current_invoice_lines
    WHERE cogs_account LIKE '642%'
)
SELECT period_month, count(promo_cost) AS gifts, coalesce(sum(promo_cost), 0) AS gift_cost,
    coalesce(sum(booked), 0)::BIGINT AS booked_cost, gift_cost - booked_cost AS unbooked_cost
FROM costs
GROUP BY period_month
