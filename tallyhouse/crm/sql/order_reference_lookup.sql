WITH handles AS (
    SELECT upper(order_code) AS handle, 1 AS preference, 'order_code' AS kind_found, order_id FROM current_orders
    UNION SELECT order_id::VARCHAR, 2, 'order_id', order_id FROM current_orders
    UNION SELECT upper(tracking_code), 3, 'tracking_code', order_id FROM fact_shipments
)
SELECT item_id, coalesce(kind_found, 'none') AS matched_by, count(order_id) AS candidates, min(order_id) AS order_id
FROM crm_items LEFT JOIN handles ON handle = upper(trim(order_ref, ' '))
WHERE kind = 'activity' AND trim(order_ref, ' ') <> ''
GROUP BY item_id, preference, kind_found
QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY preference) = 1
