-- One row per sku of the current products.
SELECT * FROM variant_entries
WHERE record_id IN (
    SELECT first(record_id ORDER BY
        modified_on DESC, ingest_method <> 'webhook', ingest_method <> 'history_log', loaded_at DESC, record_id DESC)
    FROM product_versions
    GROUP BY product_id
)
QUALIFY row_number() OVER (PARTITION BY sku ORDER BY record_id DESC) = 1
