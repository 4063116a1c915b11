WITH typed AS (
    SELECT *, try_cast(doc ->> 'total_amount' AS DECIMAL(18, 2)) AS total_amount,
        try_cast(doc ->> 'total_quantity' AS INT) AS total_quantity,
        try_cast(doc ->> 'created_on' AS TIMESTAMPTZ) AS created_on,
        try_cast(doc ->> 'issued_on' AS TIMESTAMPTZ) AS issued_on
    FROM current_entities
    WHERE entity_type IN ('order_return', 'purchase_order', 'stock_adjustment')
)
SELECT entity_type, entity_id, doc ->> 'status' AS status, total_amount, total_quantity,
    timezone('Etc/GMT-7', coalesce(issued_on, created_on))::DATE AS document_date,
    list_filter(
        list_where(
            ['created_on', 'issued_on', 'total_amount', 'total_quantity'],
            [created_on IS NULL, issued_on IS NULL, total_amount IS NULL, total_quantity IS NULL]
        ),
        lambda field: (doc ->> field) IS NOT NULL
    ) AS lost_fields
FROM typed
