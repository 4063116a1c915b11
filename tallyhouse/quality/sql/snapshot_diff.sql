WITH old_orders AS (
    SELECT * FROM order_versions
    WHERE loaded_at < TIMESTAMPTZ '2026-06-01 00:00:00+07'
    QUALIFY row_number() OVER (
        PARTITION BY order_id
        ORDER BY modified_on DESC, ingest_method <> 'webhook', ingest_method <> 'history_log', loaded_at DESC,
            record_id DESC
    ) = 1
), builds AS (
    SELECT order_id, status, unnest(line_items) AS item, 'old' AS build FROM old_orders
    UNION ALL SELECT order_id, status, unnest(line_items), 'new' FROM current_orders
)
SELECT order_id, status, item.sku, item.quantity, item.amount, count(*) FILTER (build = 'old') AS old_count,
    count(*) FILTER (build = 'new') AS new_count
FROM builds WHERE item IS NOT NULL
GROUP BY ALL
HAVING old_count <> new_count
