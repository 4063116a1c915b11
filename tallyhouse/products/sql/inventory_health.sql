WITH pace AS (
    SELECT sku, arg_max(velocity, sale_month) AS velocity, true AS has_sold FROM sku_sales_monthly GROUP BY ALL
)
SELECT sku, branch_code, on_hand, velocity,
    if(on_hand > 0, coalesce(on_hand * unit_cost::DECIMAL(28, 2), 0), 0) AS stock_value,
    CASE WHEN on_hand <= 0 THEN 0 WHEN velocity > 0 THEN on_hand / velocity END AS days_of_supply,
    coalesce(on_hand <= 0, false) AS is_out, coalesce(on_hand BETWEEN 1 AND min_qty, false) AS is_low,
    coalesce(max_qty > 0 AND on_hand > max_qty, false) AS is_over,
    has_sold IS NULL OR coalesce(days_of_supply > 90 + 1e-11, false) AS is_slow, has_sold IS NULL AS is_dead,
    if(is_dead, stock_value, 0) AS value_at_risk
FROM stock_entries SEMI JOIN catalogue USING (record_id, sku) LEFT JOIN pace USING (sku)
