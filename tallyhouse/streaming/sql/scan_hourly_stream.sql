WITH arrivals AS (
    SELECT entity_id AS token, coalesce(try_cast(doc ->> 'occurred_at' AS TIMESTAMPTZ), event_at) AS scanned_at,
        coalesce(doc ->> 'campaign', 'none') AS campaign, min(loaded_at) AS arrived_at
    FROM (SELECT *, try_cast(payload AS JSON) AS doc FROM entity_log WHERE entity_type = 'scan')
    GROUP BY ALL
), judged AS (
    SELECT *, arrived_at BETWEEN scanned_at AND scanned_at + INTERVAL 24 HOUR AS is_timely FROM arrivals
)
SELECT date_trunc('hour', scanned_at) AS scan_hour, campaign, count(*) FILTER (is_timely) AS scans,
    count(DISTINCT token) FILTER (is_timely) AS tokens, count(*) FILTER (NOT is_timely) AS untimely
FROM judged GROUP BY ALL
