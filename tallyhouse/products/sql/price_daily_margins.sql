WITH daily AS (
    SELECT sku, price_list, (timezone('Etc/GMT-7', observed_at) - INTERVAL 6 HOUR)::DATE AS business_day, price
    FROM price_entries
    WHERE ingest_method = 'daily_capture'
    QUALIFY row_number() OVER (PARTITION BY sku, price_list, business_day ORDER BY observed_at DESC, record_id DESC) = 1
), costs AS (
    SELECT sku, business_day, price AS cost FROM daily WHERE price_list = 'COST' AND price > 0
)
SELECT sku, price_list, business_day, price, coalesce(price > 0, false) AS is_configured, cost,
    if(is_configured AND price_list <> 'COST', (price - cost)::DOUBLE / price::DOUBLE, NULL) AS margin,
    margin IS NOT NULL AND price < cost AS is_below_cost
FROM daily LEFT JOIN costs USING (sku, business_day)
