WITH pushes AS (
    SELECT 'previous' AS push, TIMESTAMPTZ '2026-06-15 00:00:00+07' AS cutoff UNION ALL SELECT 'this',
        TIMESTAMPTZ 'infinity'
), seen_customers AS (
    SELECT * FROM customer_versions JOIN pushes ON loaded_at < cutoff
    QUALIFY row_number() OVER (
        PARTITION BY push, customer_id
        ORDER BY modified_on DESC, ingest_method <> 'webhook', ingest_method <> 'history_log', loaded_at DESC,
            record_id DESC
    ) = 1
), seen_orders AS (
    SELECT * FROM order_versions JOIN pushes ON loaded_at < cutoff
    QUALIFY row_number() OVER (
        PARTITION BY push, order_id
        ORDER BY modified_on DESC, ingest_method <> 'webhook', ingest_method <> 'history_log', loaded_at DESC,
            record_id DESC
    ) = 1
), bought AS (
    SELECT push, customer_id, count(*) AS purchases, sum(total) AS spent,
        timezone('Etc/GMT-7', max(created_on))::DATE AS last_date
    FROM seen_orders WHERE created_on IS NOT NULL AND coalesce(status, '') NOT IN ('cancelled', 'draft') GROUP BY ALL
), opted_in AS (
    SELECT DISTINCT push, doc ->> 'buyer_code' AS customer_code, true AS has_opted_in
    FROM (SELECT *, try_cast(payload AS JSON) AS doc FROM entity_log) JOIN pushes ON loaded_at < cutoff
    WHERE entity_type = 'optin' AND (doc ->> 'is_gift') IS DISTINCT FROM 'true'
        AND regexp_full_match(doc ->> 'phone', '[^*]*\d[^*]*')
), fields AS (
    SELECT push, customer_id, {
        customer_type: coalesce(
            [t FOR t IN ['WHOLESALE', 'PARTNER', 'STAFF', 'KOL', 'CROSSBORDER'] IF contains(group_code, t)][1], 'RETAIL'
        ),
        value_group: CASE
            WHEN spent >= 50000000 OR purchases >= 20 THEN 'VIP' WHEN spent >= 20000000 THEN 'GOLD'
            WHEN spent >= 5000000 THEN 'SILVER' ELSE 'BRONZE'
        END,
        recency_days: coalesce(DATE '2026-06-17' - last_date, 0)::INT,
        is_contactable: coalesce(phone, '') <> '' OR has_opted_in IS NOT NULL
    } AS sent
    FROM seen_customers LEFT JOIN bought USING (push, customer_id) LEFT JOIN opted_in USING (push, customer_code)
)
SELECT later.customer_id, if(earlier.customer_id IS NULL, 'new', 'changed') AS change_kind, unnest(later.sent)
FROM fields later LEFT JOIN fields earlier ON earlier.customer_id = later.customer_id AND earlier.push = 'previous'
WHERE later.push = 'this' AND later.sent IS DISTINCT FROM earlier.sent
