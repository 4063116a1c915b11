WITH sold AS (
    SELECT *, order_month AS sale_month, sum(amount) OVER (PARTITION BY sku, order_month, source_code) AS source_amount
    FROM order_lines
    WHERE scope_sales AND status IS DISTINCT FROM 'cancelled' AND amount > 0 AND sku IS NOT NULL
        AND order_date BETWEEN DATE '2024-06-01' AND DATE '2026-05-31'
)
SELECT sku, sale_month, coalesce(sum(quantity), 0)::BIGINT AS units, sum(line_net) AS net_revenue,
    count(DISTINCT order_id) AS order_count, units / count(DISTINCT order_date) AS velocity,
    net_revenue / nullif(sum(net_revenue) OVER (PARTITION BY sale_month), 0) AS revenue_share,
    first(source_code ORDER BY source_amount DESC, source_code) AS top_source,
    (last_day(sale_month) - max(order_date))::INT AS idle_days,
    idle_days > 14 AND rank() OVER (PARTITION BY sale_month ORDER BY round(net_revenue::DECIMAL(30, 6), 2) DESC) > 200
        AS is_slow
FROM sold
GROUP BY sku, sale_month
