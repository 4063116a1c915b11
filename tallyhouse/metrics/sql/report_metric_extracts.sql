WITH sales AS (
    SELECT o.*, first_date FROM scoped_orders o LEFT JOIN customer_profiles USING (customer_id) WHERE scope_sales
), sales_returns AS (
    SELECT return_date FROM current_returns r JOIN named_orders USING (order_code)
    WHERE r.status = 'returned' AND scope_sales
)
SELECT window_name, count(order_id) AS orders_count, count(*) FILTER (NOT is_active) AS cancelled_orders,
    coalesce(sum(net) FILTER (is_active), 0) AS net_sales, coalesce(sum(gross) FILTER (is_active), 0) AS gross_revenue,
    coalesce(sum(total_discount) FILTER (is_active), 0)::DOUBLE / nullif(gross_revenue, 0)::DOUBLE AS discount_rate,
    net_sales::DOUBLE / greatest(count(*) FILTER (is_active), 1) AS aov,
    count(DISTINCT customer_id) FILTER (is_active AND first_date < window_start) AS returning_customers,
    coalesce(sum(net) FILTER (is_active AND first_date < window_start), 0)::DOUBLE / nullif(net_sales, 0)::DOUBLE
        AS returning_share,
    (SELECT count(*) FROM customer_profiles p WHERE p.first_date BETWEEN window_start AND window_end) AS new_customers,
    (SELECT count(*) FROM sales_returns WHERE return_date BETWEEN window_start AND window_end) AS return_count
FROM weekly_report_windows LEFT JOIN sales ON order_date BETWEEN window_start AND window_end
GROUP BY window_name, window_start, window_end
