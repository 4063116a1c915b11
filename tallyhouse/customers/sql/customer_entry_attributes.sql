WITH entries AS (
    SELECT customer_id, order_id, order_month, source_code, total FROM scoped_orders
    WHERE is_purchase AND scope_sales
        AND customer_id IN (SELECT customer_id FROM current_customers WHERE customer_type = 'RETAIL')
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY created_on, order_id) = 1
), contents AS (
    SELECT order_id, first(sku ORDER BY amount DESC, sku) AS main_sku, count(DISTINCT sku) AS skus
    FROM order_lines WHERE sku IS NOT NULL GROUP BY ALL
)
SELECT customer_id, order_month AS entry_month, source_code AS entry_source, coalesce(main_sku, 'Unknown') AS entry_sku,
    coalesce(category, 'Unknown') AS entry_category, if(skus >= 2, '2+', '1') AS basket,
    CASE WHEN total < 300000 THEN 'LOW' WHEN total < 1000000 THEN 'MID' WHEN total < 3000000 THEN 'HIGH'
        ELSE 'PREMIUM' END
        AS value_band
FROM entries LEFT JOIN contents USING (order_id) LEFT JOIN catalogue ON sku = main_sku
