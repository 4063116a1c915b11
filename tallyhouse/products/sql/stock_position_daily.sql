SELECT sku, branch_code, (timezone('Etc/GMT-7', observed_at) - INTERVAL 6 HOUR)::DATE AS business_day,
    coalesce(branch_name, 'Unknown') AS branch_name, on_hand,
    if(on_hand > 0, coalesce(on_hand * unit_cost::DECIMAL(28, 2), 0), 0) AS stock_value,
    if(reserved > 0, coalesce(reserved * unit_cost::DECIMAL(28, 2), 0), 0) AS reserved_value
FROM stock_entries LEFT JOIN branches USING (branch_code)
WHERE ingest_method = 'daily_capture'
QUALIFY row_number() OVER (PARTITION BY sku, branch_code, business_day ORDER BY observed_at DESC, record_id DESC) = 1
