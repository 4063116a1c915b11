WITH paid AS (
    SELECT * FROM order_lines WHERE is_purchase AND amount > 0 AND sku IS NOT NULL
), per_sku AS (
    SELECT customer_id, sku, count(DISTINCT order_id) AS order_count, coalesce(sum(quantity), 0) AS units,
        max(created_on) AS last_at, sum(amount) AS spent
    FROM paid GROUP BY ALL
), ranked AS (
    SELECT customer_id, max(order_count) AS top_orders,
        list(sku ORDER BY order_count DESC, units DESC, last_at DESC, spent DESC, sku) AS skus
    FROM per_sku GROUP BY ALL
), latest AS (
    SELECT customer_id, first(sku ORDER BY created_on DESC, quantity DESC, amount DESC, sku) AS last_sku FROM paid
    GROUP BY ALL
)
SELECT customer_id, skus[1] AS top_sku, top_orders, skus[2] AS second_sku, last_sku
FROM ranked JOIN latest USING (customer_id)
