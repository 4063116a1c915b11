WITH booked AS (
    SELECT product_code AS ledger_code, date_trunc('month', posting_date)::DATE AS sale_month,
        coalesce(sum(cogs_amount), 0) / sum(quantity) AS unit_cost
    FROM current_invoice_lines WHERE NOT is_promo AND product_code NOT LIKE 'SVC-%'
    GROUP BY ALL HAVING sum(quantity) > 0
), issued AS (
    SELECT sku, date_trunc('month', issued_date)::DATE AS sale_month, sum(cost_amount) AS stock_cost
    FROM current_moves WHERE trans_type = 301 AND export_quantity > 0 GROUP BY ALL
), costed AS (
    SELECT sku, sale_month, unit_cost, m.units * p.units AS base_units,
        coalesce(base_units * unit_cost, stock_cost) AS cogs,
        CASE WHEN unit_cost IS NOT NULL THEN 'ledger' WHEN stock_cost IS NOT NULL THEN 'stock' END AS cost_source,
        1 - cogs / nullif(net_revenue, 0) AS margin
    FROM sku_sales_monthly m JOIN dim_products p USING (sku)
    LEFT JOIN booked USING (ledger_code, sale_month) LEFT JOIN issued USING (sku, sale_month)
)
SELECT sku, sale_month, cogs, cost_source, margin,
    unit_cost / nullif(sum(cogs) OVER last_three / nullif(sum(base_units) OVER last_three, 0), 0) AS cost_index,
    coalesce(margin < 0.1 - 1e-11, false) AS is_outlier
FROM costed
WINDOW last_three AS (PARTITION BY sku, unit_cost IS NULL ORDER BY sale_month ROWS 2 PRECEDING)
