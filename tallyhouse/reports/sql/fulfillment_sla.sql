WITH shipped AS (
    SELECT order_id, timezone('Etc/GMT-7', min(shipped_at)) AS left_at,
        bool_or(shipment_state = 'DELIVERED') AS delivered,
        first(coalesce(carrier, 'unknown') ORDER BY shipped_at, shipment_pos)
            FILTER (shipped_at IS NOT NULL) AS first_carrier
    FROM fact_shipments GROUP BY ALL
), timed AS (
    SELECT *, timezone('Etc/GMT-7', created_on) AS placed_at, date_diff('hour', placed_at, left_at) AS ship_hours,
        if(status IN ('completed', 'archived'), NULL, date_diff('hour', placed_at, TIMESTAMP '2026-06-18'))
            AS open_hours
    FROM current_orders LEFT JOIN shipped USING (order_id)
    WHERE is_active AND order_date IS NOT NULL
)
SELECT order_month, coalesce(first_carrier, 'unshipped') AS carrier, count(*) AS order_count,
    count(*) FILTER (ship_hours < 4) AS under_4h, count(*) FILTER (ship_hours < 12) AS under_12h,
    count(*) FILTER (ship_hours < 24) AS under_24h, median(ship_hours) AS median_ship_hours,
    count(*) FILTER (left_at::DATE = order_date) / count(*) AS same_day_rate,
    count(*) FILTER (delivered) / count(*) AS delivered_rate,
    avg(date_diff('hour', placed_at, timezone('Etc/GMT-7', completed_on))) AS mean_complete_hours,
    count(*) FILTER (open_hours > 24) AS open_24h, count(*) FILTER (open_hours > 48) AS open_48h
FROM timed GROUP BY ALL
