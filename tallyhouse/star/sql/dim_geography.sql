WITH places AS (
    SELECT ship_to AS a, modified_on FROM current_orders
    UNION ALL SELECT bill_to, modified_on FROM current_orders
    UNION ALL SELECT list_filter(addresses, lambda a: a IS NOT NULL)[1], modified_on FROM current_customers
)
SELECT trim(a.province, ' ') AS province, coalesce(trim(a.district, ' '), '') AS district,
    coalesce(trim(a.ward, ' '), '') AS ward, coalesce(trim(a.country, ' '), 'Homeland') AS country,
    count(*) AS uses, max(modified_on) AS last_seen_at
FROM places
WHERE trim(a.province, ' ') NOT IN ('', 'Unknown')
GROUP BY ALL
UNION ALL SELECT 'Unknown', 'Unknown', 'Unknown', 'Unknown', 0, NULL
