-- The order that each code refers to.
SELECT * FROM scoped_orders
WHERE order_code IS NOT NULL
QUALIFY order_id = min(order_id) OVER (PARTITION BY order_code)
