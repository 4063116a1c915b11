WITH claimed AS (
    SELECT try_cast(doc ->> 'day' AS DATE) AS order_date,
        coalesce(sum(try_cast(doc ->> 'orders' AS BIGINT)), 0)::BIGINT AS source_orders
    FROM current_entities WHERE entity_type = 'source_count' AND order_date IS NOT NULL GROUP BY ALL
)
SELECT order_date, source_orders, count(order_id) AS lake_orders,
    (lake_orders - source_orders) / nullif(source_orders, 0) AS drift,
    CASE WHEN drift IS NULL THEN 'unknown' WHEN abs(drift) > 0.05 THEN 'fail' WHEN abs(drift) > 0.01 THEN 'warn'
        ELSE 'ok' END
        AS verdict
FROM claimed LEFT JOIN current_orders USING (order_date)
GROUP BY order_date, source_orders
