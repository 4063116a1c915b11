WITH spans AS (
    SELECT sku, min(order_date) AS first_sold, max(order_date) AS last_sold FROM order_lines
    WHERE scope_sales AND status IS DISTINCT FROM 'cancelled' AND order_date IS NOT NULL
        AND amount > 0 AND sku IS NOT NULL
    GROUP BY ALL
)
SELECT spans.*, momentum, (DATE '2026-06-17' - last_sold)::INT AS idle_days,
    CASE
        WHEN DATE '2026-06-17' - first_sold < 90 THEN 'NEW' WHEN idle_days > 90 THEN 'DORMANT'
        WHEN momentum = 'DECELERATING' THEN 'DECLINING' WHEN momentum = 'ACCELERATING' THEN 'GROWING' ELSE 'MATURE'
    END AS lifecycle_stage
FROM spans LEFT JOIN product_abc_momentum USING (sku)
