WITH logged AS (
    SELECT 'order' AS feed, record_id, order_id AS entity_id, ingest_method, modified_on, loaded_at FROM order_versions
    UNION ALL SELECT 'customer', record_id, customer_id, ingest_method, modified_on, loaded_at FROM customer_versions
), tiered AS (
    SELECT *, timezone('Etc/GMT-7', loaded_at)::DATE AS loaded_on, DATE '2026-06-17' - loaded_on AS age,
        CASE WHEN age < 30 THEN 'hot' WHEN age < 45 THEN 'warm' ELSE 'cold' END AS tier,
        date_trunc(CASE tier WHEN 'hot' THEN 'day' WHEN 'warm' THEN 'week' ELSE 'month' END, loaded_on)::DATE
            AS period_start
    FROM logged
)
SELECT feed, record_id, entity_id, tier, period_start FROM tiered
QUALIFY tier = 'hot' OR (feed = 'order' AND ingest_method = 'history_log') OR row_number() OVER (
    PARTITION BY feed, entity_id, tier, period_start
    ORDER BY modified_on DESC, ingest_method <> 'webhook', ingest_method <> 'history_log', loaded_at DESC,
        record_id DESC
) = 1
