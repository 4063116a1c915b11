-- What the nightly pull lands, but for the payload hash.
WITH records AS (
    SELECT msg_id, entity_type, unnest(doc -> '$.records[*]') AS content,
        generate_subscripts(json_extract(doc, '$.records[*]'), 1)::INT AS record_no
    FROM messages
    WHERE feed = 'pos_page'
)
SELECT msg_id, record_no, entity_type AS entity, content ->> 'id' AS entity_id,
    try_cast(coalesce(nullif(content ->> 'modified_on', ''), content ->> 'created_on') AS TIMESTAMPTZ) AS event_at,
    strftime(timezone('UTC', event_at), '%Y-%m') AS event_month
FROM records
WHERE entity_id IS NOT NULL AND event_at IS NOT NULL
