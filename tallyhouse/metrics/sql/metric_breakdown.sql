WITH firsts AS (
    SELECT order_id FROM current_orders
    WHERE is_purchase AND customer_id IN (SELECT customer_id FROM current_customers)
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY created_on, order_id) = 1
), grouped AS (
    SELECT source_code, branch_code, coalesce(sum(net) FILTER (is_active AND scope_sales), 0) AS net_sales,
        count(*) FILTER (is_active AND scope_sales) AS active_orders_count, count(firsts.order_id) AS new_customers
    FROM scoped_orders LEFT JOIN firsts USING (order_id)
    WHERE (scope_sales OR firsts.order_id IS NOT NULL) AND order_date BETWEEN DATE '2025-06-18' AND DATE '2026-06-17'
    GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY net_sales DESC, source_code, branch_code) AS rank, * FROM grouped
