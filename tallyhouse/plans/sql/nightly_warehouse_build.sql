SELECT 'fact_orders' AS mart, count(*) AS row_count, coalesce(sum(total), 0) AS amount FROM current_orders
UNION ALL SELECT 'fact_order_lines', count(*), coalesce(sum(amount), 0) FROM order_lines
UNION ALL SELECT 'fact_payments', count(*), coalesce(sum(amount), 0) FROM fact_payments
UNION ALL SELECT 'fact_shipments', count(*), NULL FROM fact_shipments
UNION ALL SELECT 'fact_returns', count(*), coalesce(sum(total_amount), 0) FROM current_returns
UNION ALL SELECT 'dim_customers', count(*) + 1, NULL FROM current_customers
UNION ALL SELECT 'dim_products', count(sku) + 1, NULL FROM (SELECT sku FROM catalogue UNION SELECT sku FROM order_lines)
UNION ALL SELECT 'dim_branches', count(*) + 1, NULL FROM branches
UNION ALL SELECT 'dim_staff', count(DISTINCT seller) + 1, NULL FROM current_orders
UNION ALL SELECT 'dim_promotions', count(DISTINCT coupon_code) + 1, NULL FROM current_orders
UNION ALL SELECT 'dim_date', DATE '2030-12-30' - DATE '2010-01-01' + 2, NULL
UNION ALL SELECT 'dim_time', 24 * 60, NULL
