WITH members AS (
    SELECT order_id, sku, count(*) OVER (PARTITION BY sku) AS support, count(DISTINCT order_id) OVER () AS all_baskets
    FROM (SELECT DISTINCT order_id, sku FROM order_lines
    WHERE is_active AND scope_retail AND amount > 0 AND sku IS NOT NULL)
)
SELECT a.sku AS sku_a, b.sku AS sku_b, count(*) AS baskets, baskets / a.support AS confidence_ab,
    baskets / b.support AS confidence_ba, baskets * a.all_baskets / (a.support * b.support) AS lift
FROM members a JOIN members b ON a.order_id = b.order_id AND a.sku < b.sku
GROUP BY a.sku, b.sku, a.support, b.support, a.all_baskets
HAVING baskets >= 2
