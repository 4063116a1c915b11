SELECT msg_id,
    coalesce(regexp_replace(lower(entity_type), '^(order|customer|product)s$', '\1'), 'unknown') AS entity,
    CASE
        WHEN doc IS NULL THEN 'bad_json'
        WHEN json_type(doc, '$.payload') IS DISTINCT FROM 'OBJECT' THEN 'no_payload'
        WHEN coalesce(doc ->> '$.payload.id', '') = '' OR json_extract(doc, '$.payload.id')::VARCHAR = '0' THEN 'no_id'
        ELSE 'landed'
    END AS outcome,
    if(outcome = 'landed', doc ->> '$.payload.id', NULL) AS entity_id,
    if(outcome = 'landed', coalesce(doc ->> 'action', 'unknown'), NULL) AS event_type,
    if(outcome = 'landed', strftime(timezone('UTC', received_at), '%Y-%m'), NULL) AS event_month
FROM messages
WHERE feed = 'pos_webhook'
