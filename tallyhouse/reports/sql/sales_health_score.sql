WITH totals AS (
    SELECT coalesce(sum(net) FILTER (is_now), 0)::DOUBLE AS net_now, count(*) FILTER (is_now) AS orders_now,
        coalesce(sum(net) FILTER (NOT is_now), 0)::DOUBLE AS net_before, count(*) FILTER (NOT is_now) AS orders_before,
        count(DISTINCT customer_id) FILTER (is_now AND first_date < DATE '2026-06-10')
            / nullif(count(DISTINCT customer_id) FILTER (is_now), 0) AS returning_share
    FROM (SELECT *, order_date >= DATE '2026-06-10' AS is_now FROM scoped_orders)
    LEFT JOIN customer_metrics_refresh USING (customer_id)
    WHERE is_active AND scope_retail AND order_date BETWEEN DATE '2026-06-03' AND DATE '2026-06-16'
), growth AS (
    SELECT returning_share,
        [CASE WHEN g >= 0.05 THEN 25 WHEN g >= 0 THEN 20 WHEN g >= -0.1 THEN 15 WHEN g >= -0.25 THEN 8 ELSE 0 END
            FOR g IN [round(net_now / nullif(net_before, 0) - 1, 12),
                round(orders_now / nullif(orders_before, 0) - 1, 12)]] AS points,
        round(net_now / greatest(orders_now, 1) / nullif(net_before / greatest(orders_before, 1), 0) - 1, 12)
            AS aov_growth
    FROM totals
)
SELECT points[1] AS revenue_score, points[2] AS orders_score, returning_share,
    CASE WHEN returning_share >= 0.5 THEN 25 WHEN returning_share >= 0.35 THEN 20 WHEN returning_share >= 0.2 THEN 12
        ELSE 5 END
        AS loyalty_score,
    CASE
        WHEN aov_growth IS NULL THEN 12 WHEN aov_growth > 0.15 THEN 20 WHEN aov_growth >= -0.05 THEN 25
        WHEN aov_growth >= -0.15 THEN 15 ELSE 5
    END AS aov_score,
    revenue_score + orders_score + loyalty_score + aov_score AS health_score
FROM growth
