WITH gaps AS (
    SELECT customer_id, order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY created_on) AS gap
    FROM scoped_orders WHERE is_known AND scope_sales
)
SELECT
    CASE
        WHEN gap <= 7 THEN '1-7' WHEN gap <= 14 THEN '8-14' WHEN gap <= 30 THEN '15-30' WHEN gap <= 60 THEN '31-60'
        WHEN gap <= 90 THEN '61-90' ELSE '91+'
    END AS gap_band,
    count(*) AS gaps, count(DISTINCT customer_id) AS customers, avg(gap) AS mean_days
FROM gaps WHERE gap > 0 GROUP BY ALL
