WITH refunded AS (
    SELECT sku, date_trunc('month', return_date)::DATE AS sale_month, count(*) AS n, sum(sold_quantity) AS pieces,
        sum(refund) AS paid_back
    FROM return_allocation GROUP BY ALL
), invoiced AS (
    SELECT product_code AS ledger_code, date_trunc('month', posting_date)::DATE AS sale_month,
        (coalesce(sum(revenue_gross), 0) - coalesce(sum(discount_amount), 0)) / sum(quantity) AS unit_revenue
    FROM current_invoice_lines WHERE NOT is_promo GROUP BY ALL
)
SELECT sku, sale_month, coalesce(n, 0) AS return_count, coalesce(pieces, 0)::BIGINT AS return_quantity,
    coalesce(paid_back, 0) AS refund, return_count / order_count AS return_rate, cogs, cost_source,
    CASE cost_source WHEN 'stock' THEN net_revenue WHEN 'ledger' THEN m.units * p.units * unit_revenue END
        AS revenue_base,
    revenue_base - cogs - refund AS adjusted_profit,
    if(revenue_base > 1e-6, adjusted_profit / revenue_base, NULL) AS adjusted_margin
FROM sku_sales_monthly m JOIN sku_economics_monthly USING (sku, sale_month) JOIN dim_products p USING (sku)
LEFT JOIN refunded USING (sku, sale_month) LEFT JOIN invoiced USING (ledger_code, sale_month)
