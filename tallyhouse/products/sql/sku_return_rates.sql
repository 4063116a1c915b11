WITH sold AS (
    SELECT sku, count(DISTINCT order_id) AS sold_orders FROM order_lines WHERE scope_sales GROUP BY ALL
), returned AS (
    SELECT sku, refund, coalesce(reason, 'unknown') AS why, count(*) OVER (PARTITION BY sku, why) AS frequency
    FROM return_allocation JOIN current_returns USING (return_id)
)
SELECT sku, sold_orders, count(*) AS return_count, sum(refund) AS refund, count(*) / sold_orders AS return_rate,
    first(why ORDER BY frequency DESC, why) AS top_reason,
    CASE WHEN return_rate > 0.1 THEN 'review_supplier' WHEN return_rate > 0.05 THEN 'investigate'
        ELSE 'monitor' END AS advice
FROM returned JOIN sold USING (sku)
WHERE sold_orders >= 3
GROUP BY sku, sold_orders
