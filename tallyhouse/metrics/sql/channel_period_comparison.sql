WITH sales AS (
    SELECT *, order_date BETWEEN DATE '2026-06-15' AND DATE '2026-06-17' AS is_now,
        order_date BETWEEN DATE '2026-06-08' AND DATE '2026-06-10' AS is_before
    FROM scoped_orders WHERE scope_sales AND is_active AND (is_now OR is_before)
)
SELECT source_code, channel_format, coalesce(sum(net) FILTER (is_now), 0) AS net_sales,
    count(*) FILTER (is_now) AS order_count,
    net_sales::DOUBLE / greatest(order_count, 1) AS aov, coalesce(sum(net) FILTER (is_before), 0) AS prev_net_sales,
    count(*) FILTER (is_before) AS prev_order_count, prev_net_sales::DOUBLE / greatest(prev_order_count, 1) AS prev_aov,
    (net_sales - prev_net_sales)::DOUBLE / nullif(prev_net_sales, 0)::DOUBLE AS sales_change,
    row_number() OVER (ORDER BY net_sales DESC, source_code)::INT AS sales_rank
FROM sales
GROUP BY source_code, channel_format
