WITH rates AS (
    SELECT order_id, 'line' AS family, max(discount::DOUBLE / (price * quantity)::DOUBLE) AS rate
    FROM order_lines WHERE discount > 0 AND price > 0 AND quantity > 0 GROUP BY ALL
    UNION ALL
    SELECT order_id,
        CASE
            WHEN primary_type = 'voucher' THEN 'voucher'
            WHEN primary_type IN ('bundle', 'campaign', 'sampling') THEN 'campaign' ELSE 'negotiated'
        END,
        max_rate / 100
    FROM order_discount_classes WHERE max_rate IS NOT NULL
)
SELECT customer_id, family, count(*) AS order_count, max(rate) AS deepest_rate,
    last(rate ORDER BY created_on, order_id) AS last_rate
FROM rates JOIN current_orders USING (order_id) WHERE is_purchase GROUP BY ALL
