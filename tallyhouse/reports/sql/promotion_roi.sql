WITH baselines AS (
    SELECT source_code, sum(net)::DOUBLE / count(*) AS baseline FROM recent_retail_orders WHERE total_discount = 0
    GROUP BY ALL
)
SELECT coalesce(coupon_code, '(none)') AS promotion, count(*) AS order_count, sum(total_discount) AS discount,
    coalesce(sum(net), 0) AS revenue, coalesce(sum(baseline), 0) AS baseline_revenue,
    ((revenue - discount)::DOUBLE - baseline_revenue) / discount::DOUBLE AS roi,
    count(*) FILTER (gross > 0 AND total_discount >= 0.3 * gross) AS deep_orders
FROM recent_retail_orders LEFT JOIN baselines USING (source_code)
WHERE total_discount > 0
GROUP BY promotion
