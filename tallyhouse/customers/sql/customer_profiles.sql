-- Every known customer with their metrics and value group.
SELECT c.*, m.* EXCLUDE (customer_id, order_count, lifetime_value),
    coalesce(m.order_count, 0) AS order_count, coalesce(m.lifetime_value, 0) AS lifetime_value,
    CASE
        WHEN m.lifetime_value >= 50000000 OR m.order_count >= 20 THEN 'VIP'
        WHEN m.lifetime_value >= 20000000 THEN 'GOLD'
        WHEN m.lifetime_value >= 5000000 THEN 'SILVER'
        ELSE 'BRONZE'
    END AS value_group
FROM current_customers c LEFT JOIN customer_metrics_refresh m ON m.customer_id = c.customer_id
