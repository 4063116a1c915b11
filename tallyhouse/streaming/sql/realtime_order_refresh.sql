SELECT entity_id AS order_id, msg_id, doc ->> '$.payload.status' AS status,
    try_cast(doc ->> '$.payload.total' AS DECIMAL(18, 2)) AS total,
    (total - coalesce(try_cast(doc ->> '$.payload.total_tax' AS DECIMAL(18, 2)), 0))::DECIMAL(18, 2) AS net_revenue,
    try_cast(doc ->> '$.payload.modified_on' AS TIMESTAMPTZ) AS modified_on,
    coalesce(json_array_length(doc, '$.payload.line_items'), 0)::INT AS line_count
FROM webhook_landing_stream JOIN messages USING (msg_id)
WHERE entity = 'order' AND outcome = 'landed'
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY modified_on DESC, received_at DESC, msg_id DESC) = 1
