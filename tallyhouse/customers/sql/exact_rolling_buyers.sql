-- The figures that the rolling estimate of distinct buyers approximates.
SELECT report_date, coalesce(channel_format, 'ALL') AS channel_format, count(*) AS order_count,
    count(DISTINCT customer_id) AS buyers
FROM (SELECT *, order_date + unnest(range(30))::INT AS report_date FROM scoped_orders
WHERE is_purchase AND scope_sales) o
WHERE report_date BETWEEN DATE '2024-01-01' AND DATE '2026-06-17'
GROUP BY report_date, ROLLUP (o.channel_format)
