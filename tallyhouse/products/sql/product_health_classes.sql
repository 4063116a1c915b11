WITH latest AS (
    SELECT sku, margin FROM sku_economics_monthly QUALIFY sale_month = max(sale_month) OVER ()
), scores AS (
    SELECT sku, ntile(5) OVER (ORDER BY round(mean_velocity::DECIMAL(30, 10), 4), sku)::INT AS velocity_score,
        ntile(5) OVER (ORDER BY round(margin::DECIMAL(30, 10), 4), sku)::INT AS margin_score
    FROM latest JOIN product_abc_momentum USING (sku)
    WHERE margin IS NOT NULL
), stocked AS (
    SELECT sku, sum(on_hand) AS on_hand, sum(stock_value) AS worth, bool_or(is_dead) AS any_dead,
        bool_or(is_out OR is_low OR days_of_supply < 14 - 1e-11) AS runs_short
    FROM inventory_health GROUP BY ALL
)
SELECT sku, velocity_score, margin_score,
    CASE
        WHEN velocity_score = 3 OR margin_score = 3 THEN 'BALANCED'
        WHEN velocity_score > 3 THEN if(margin_score > 3, 'STAR', 'WORKHORSE')
        WHEN velocity_score < 3 THEN if(margin_score > 3, 'QUESTION', 'DOG')
    END AS health_class,
    coalesce(worth, 0) AS stock_value, coalesce(any_dead, false) AS is_dead,
    coalesce(runs_short AND (velocity_score >= 3 OR abc_class = 'A'), false) AS stockout_risk
FROM (SELECT sku FROM latest UNION SELECT sku FROM stocked WHERE on_hand > 0)
LEFT JOIN scores USING (sku) LEFT JOIN stocked USING (sku) LEFT JOIN product_abc_momentum USING (sku)
