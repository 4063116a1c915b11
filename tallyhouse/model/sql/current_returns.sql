-- One row per return.
SELECT entity_id AS return_id, doc ->> 'order_code' AS order_code, doc ->> 'status' AS status,
    doc ->> 'reason' AS reason,
    try_cast(doc ->> 'total_amount' AS DECIMAL(18, 2)) AS total_amount,
    timezone('Etc/GMT-7', coalesce(
        try_cast(doc ->> 'issued_on' AS TIMESTAMPTZ), try_cast(doc ->> 'created_on' AS TIMESTAMPTZ)
    ))::DATE AS return_date
FROM current_entities
WHERE entity_type = 'order_return'
