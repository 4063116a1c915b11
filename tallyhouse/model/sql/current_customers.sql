-- One row per customer, from their newest version.
SELECT *,
    coalesce(
        list_filter(['WHOLESALE', 'PARTNER', 'STAFF', 'KOL', 'CROSSBORDER'], lambda t: contains(group_code, t))[1],
        'RETAIL'
    ) AS customer_type,
    phone IS NULL OR phone = '' OR contains(phone, '*') AS is_masked,
    regexp_replace(phone, '[^0-9+]', '', 'g') AS dialled,
    CASE
        WHEN is_masked OR NOT regexp_matches(phone, '[0-9]') THEN NULL
        WHEN dialled LIKE '+84%' THEN '0' || dialled[4:]
        WHEN dialled LIKE '84%' AND length(dialled) >= 11 THEN '0' || dialled[3:]
        ELSE dialled
    END AS normal_phone,
    nullif(lower(trim(email, ' ')), '') AS normal_email
FROM customer_versions
QUALIFY row_number() OVER (
    PARTITION BY customer_id
    ORDER BY modified_on DESC, ingest_method <> 'webhook', ingest_method <> 'history_log', loaded_at DESC,
        record_id DESC
) = 1
