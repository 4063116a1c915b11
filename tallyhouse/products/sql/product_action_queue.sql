WITH latest AS (
    SELECT sku, net_revenue, units, is_outlier, cost_index
    FROM sku_sales_monthly JOIN sku_economics_monthly USING (sku, sale_month)
    QUALIFY sale_month = max(sale_month) OVER ()
), chosen AS (
    SELECT *,
        CASE
            WHEN stockout_risk THEN 1
            WHEN is_dead AND stock_value > 0 AND category <> 'Packaging' THEN 2
            WHEN is_outlier OR cost_index > 1.2 + 1e-11
                OR (momentum = 'DECELERATING' AND health_class = 'WORKHORSE') THEN 3
            WHEN health_class = 'QUESTION' THEN 4
        END AS priority
    FROM product_health_classes
    LEFT JOIN latest USING (sku) LEFT JOIN product_abc_momentum USING (sku) LEFT JOIN catalogue USING (sku)
)
SELECT sku, ['RESTOCK_NOW', 'CLEAR_DEADSTOCK', 'REVIEW_MARGIN', 'PROMOTE'][priority] AS action_type, priority,
    coalesce(CASE priority
        WHEN 1 THEN 7 * mean_velocity * net_revenue / nullif(units, 0) WHEN 4 THEN 2 * net_revenue
        ELSE stock_value::DOUBLE
    END, 0) AS value_at_stake
FROM chosen
WHERE priority IS NOT NULL
