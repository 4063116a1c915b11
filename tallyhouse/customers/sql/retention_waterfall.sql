WITH standing AS (
    SELECT month_end, customer_id, month_end - max(order_date) AS idle_days
    FROM current_orders JOIN closed_month_ends ON order_date <= month_end
    WHERE is_purchase
    GROUP BY month_end, customer_id
), counted AS (
    SELECT month_end, CASE WHEN idle_days <= 30 THEN 'ACTIVE' WHEN idle_days <= 90 THEN 'AT_RISK'
        ELSE 'CHURNED' END AS status,
        value_group, count(*) AS customer_count
    FROM standing JOIN customer_profiles USING (customer_id)
    WHERE customer_type = 'RETAIL'
    GROUP BY 1, 2, 3
)
SELECT *, sum(customer_count) OVER (PARTITION BY month_end)::BIGINT AS base_count FROM counted
