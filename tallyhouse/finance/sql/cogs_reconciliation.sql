WITH moved AS (
    SELECT document_code AS order_code, sku,
        sum(cost_amount) FILTER (trans_type = 301 AND export_quantity > 0)
            - coalesce(sum(cost_amount) FILTER (trans_type = 350 AND import_quantity > 0), 0) AS stock_cost
    FROM current_moves GROUP BY ALL
), booked AS (
    SELECT voucher_no AS order_code, product_code AS sku, sum(cogs_amount)::BIGINT AS ledger_cost
    FROM current_invoice_lines WHERE product_code NOT LIKE 'SVC-%' AND cogs_account LIKE '632%' GROUP BY ALL
), gifts AS (
    SELECT order_code, sku, bool_and(amount IS NOT DISTINCT FROM 0) AS is_gift
    FROM order_lines SEMI JOIN named_orders USING (order_id) GROUP BY ALL
)
SELECT order_code, sku, stock_cost, ledger_cost, stock_cost - ledger_cost AS variance,
    10 * abs(variance) > abs(nullif(ledger_cost, 0)) AS is_high,
    CASE WHEN variance IS NOT NULL THEN 'both' WHEN stock_cost IS NOT NULL THEN 'stock'
        ELSE 'ledger' END AS cost_source,
    if(is_gift, stock_cost, NULL) AS promo_cost
FROM moved FULL JOIN booked USING (order_code, sku) LEFT JOIN gifts USING (order_code, sku)
WHERE order_code IS NOT NULL AND sku IS NOT NULL AND coalesce(stock_cost, ledger_cost) IS NOT NULL
