-- The latest scan per token and opt-in per token and phone, with its payload.
SELECT entity_type, entity_id AS token, try_cast(payload AS JSON) AS doc,
    if(entity_type = 'scan', '', coalesce(doc ->> 'phone', '')) AS phone,
    coalesce(try_cast(doc ->> 'occurred_at' AS TIMESTAMPTZ), event_at) AS occurred_at,
    doc ->> 'campaign' AS campaign, doc ->> 'buyer_code' AS buyer_code
FROM entity_log
WHERE entity_type IN ('scan', 'optin')
QUALIFY row_number() OVER (PARTITION BY entity_type, token, phone ORDER BY occurred_at DESC, record_id DESC) = 1
