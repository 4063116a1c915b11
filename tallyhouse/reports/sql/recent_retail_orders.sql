-- The active retail orders of the last 30 days.
SELECT * FROM scoped_orders
WHERE is_active AND scope_retail AND order_date BETWEEN DATE '2026-05-18' AND DATE '2026-06-16'
