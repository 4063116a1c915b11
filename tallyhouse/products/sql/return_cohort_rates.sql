WITH sold AS (
    SELECT order_month, count(*) AS order_count FROM scoped_orders WHERE scope_sales GROUP BY ALL
)
SELECT order_month, date_trunc('month', return_date)::DATE AS return_month, count(DISTINCT order_id) AS returned_orders,
    coalesce(sum(total_amount), 0) AS refund, order_count, returned_orders / order_count AS return_rate
FROM current_returns r JOIN named_orders USING (order_code) JOIN sold USING (order_month)
WHERE scope_sales AND r.status IS DISTINCT FROM 'cancelled'
GROUP BY order_month, return_month, order_count
