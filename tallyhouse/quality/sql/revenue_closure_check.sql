WITH sides AS (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY event_at DESC, record_id DESC) = 1 AS is_raw,
        record_id IN (SELECT record_id FROM current_orders) AS is_current
    FROM order_versions
)
SELECT timezone('Etc/GMT-7', created_on)::DATE AS order_date, coalesce(sum(total) FILTER (is_raw), 0) AS raw_revenue,
    coalesce(sum(total) FILTER (is_current), 0) AS warehouse_revenue,
    (warehouse_revenue - raw_revenue)::DOUBLE / nullif(raw_revenue, 0)::DOUBLE AS drift,
    CASE WHEN drift IS NULL THEN 'unknown' WHEN abs(drift) > 0.005 THEN 'fail' WHEN abs(drift) > 0.001 THEN 'warn'
        ELSE 'ok' END
        AS verdict
FROM sides
WHERE (is_raw OR is_current) AND created_on IS NOT NULL AND lower(coalesce(status, '')) NOT IN ('cancelled', 'voided')
GROUP BY order_date
