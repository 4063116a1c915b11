SELECT coalesce(customer_type, 'RETAIL') AS customer_type, count(*) AS order_count,
    count(DISTINCT customer_id) AS buyers, coalesce(sum(net), 0) AS net_sales
FROM scoped_orders LEFT JOIN current_customers USING (customer_id)
WHERE scope_sales AND is_active AND order_date BETWEEN DATE '2025-06-18' AND DATE '2026-06-17'
GROUP BY 1
