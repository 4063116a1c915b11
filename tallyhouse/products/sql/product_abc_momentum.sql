WITH per_sku AS (
    SELECT sku, sum(net_revenue) AS revenue, count(*) FILTER (age <= 2) AS recent_months,
        avg(velocity) FILTER (age <= 2) AS mean_velocity, max(velocity) FILTER (age = 0) AS latest
    FROM (SELECT *, date_diff('month', sale_month, max(sale_month) OVER ()) AS age FROM sku_sales_monthly)
    GROUP BY ALL
)
SELECT sku, revenue,
    sum(revenue) OVER (ORDER BY round(revenue::DECIMAL(30, 6), 2) DESC, sku) / nullif(sum(revenue) OVER (), 0)
        AS cumulative_share,
    CASE WHEN cumulative_share <= 0.8 THEN 'A' WHEN cumulative_share <= 0.95 THEN 'B' ELSE 'C' END AS abc_class,
    mean_velocity,
    CASE
        WHEN recent_months < 3 THEN NULL
        WHEN latest > 1.15 * mean_velocity + 1e-11 THEN 'ACCELERATING'
        WHEN latest < 0.85 * mean_velocity - 1e-11 THEN 'DECELERATING'
        ELSE 'STABLE'
    END AS momentum
FROM per_sku
