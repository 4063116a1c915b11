WITH listed AS (
    SELECT order_id, list({sku: sku, product_name: product_name, quantity: quantity, amount: amount} ORDER BY line_pos)
        AS items
    FROM order_lines LEFT JOIN catalogue USING (sku) GROUP BY ALL
), returned AS (
    SELECT order_id, list({return_id: return_id, status: status, total_amount: total_amount} ORDER BY return_id)
        AS refunds
    FROM fact_returns GROUP BY ALL
), settled AS (
    SELECT order_id, settlement FROM named_orders JOIN marketplace_settlement USING (order_code)
), history AS (
    SELECT order_id, list(status ORDER BY since, status) AS statuses
    FROM (SELECT order_id, status, min(modified_on) AS since FROM order_versions GROUP BY ALL)
    WHERE status IS NOT NULL AND since IS NOT NULL
    GROUP BY ALL
)
SELECT order_id, full_name AS customer_name, coalesce(items, []) AS line_items,
    coalesce(list_sum([p.amount FOR p IN payments IF p.status = 'paid']), 0) AS paid,
    coalesce(refunds, []) AS order_returns, settlement, coalesce(statuses, []) AS status_history
FROM current_orders
LEFT JOIN current_customers USING (customer_id) LEFT JOIN listed USING (order_id) LEFT JOIN returned USING (order_id)
LEFT JOIN settled USING (order_id) LEFT JOIN history USING (order_id)
