SELECT date_trunc('week', order_date)::DATE AS period, channel_format,
    coalesce(sum(net) FILTER (is_active), 0) AS net_sales,
    count(*) FILTER (is_active) AS active_orders_count, net_sales::DOUBLE / greatest(active_orders_count, 1) AS aov,
    coalesce(sum(total_discount) FILTER (is_active), 0)::DOUBLE / nullif(sum(gross) FILTER (is_active), 0)::DOUBLE
        AS discount_rate
FROM scoped_orders
WHERE scope_sales AND order_date BETWEEN DATE '2025-06-18' AND DATE '2026-06-17'
GROUP BY period, channel_format
