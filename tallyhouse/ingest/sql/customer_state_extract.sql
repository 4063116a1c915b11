WITH delivered AS (
    SELECT entity_id, doc -> 'payload' AS content, 'webhook' AS ingest_method, msg_id, 1 AS record_no
    FROM webhook_landing_stream JOIN messages USING (msg_id)
    WHERE entity = 'customer' AND outcome = 'landed'
    UNION ALL
    SELECT entity_id, json_extract(doc, '$.records[*]')[record_no], 'batch_sync', msg_id, record_no
    FROM landed_page_records JOIN messages USING (msg_id)
    WHERE entity = 'customer'
)
SELECT entity_id AS customer_id, content ->> 'code' AS customer_code, content ->> 'name' AS full_name,
    content ->> 'phone' AS phone, try_cast(content ->> 'modified_on' AS TIMESTAMPTZ) AS modified_on,
    ingest_method, msg_id, record_no
FROM delivered
QUALIFY row_number() OVER (
    PARTITION BY entity_id ORDER BY modified_on DESC, ingest_method DESC, msg_id DESC, record_no DESC
) = 1
