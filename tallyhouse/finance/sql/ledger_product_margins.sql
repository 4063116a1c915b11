WITH ledger AS (
    SELECT *, (posting_date >= DATE '2025-06-17')::INT AS counts, counts * coalesce(cogs_amount, 0) AS cost,
        coalesce(cogs_account[:3], '') AS cost_group
    FROM current_invoice_lines WHERE product_code IS NOT NULL AND posting_date IS NOT NULL
)
SELECT product_code, product_code LIKE 'SVC-%' AS is_service, max(posting_date) AS last_posted,
    CASE
        WHEN last_posted >= DATE '2026-03-17' THEN 'ACTIVE' WHEN last_posted >= DATE '2025-06-17' THEN 'LOW_ACTIVITY'
        ELSE 'DISCONTINUED'
    END AS activity,
    sum(counts * (coalesce(revenue_gross, 0) - coalesce(discount_amount, 0)))::BIGINT AS net_revenue,
    sum(if(cost_group = '632', cost, 0))::BIGINT AS goods_cost,
    sum(if(cost_group = '642', cost, 0))::BIGINT AS promo_cost,
    sum(if(cost_group IN ('632', '642'), 0, cost))::BIGINT AS other_cost,
    net_revenue - sum(cost)::BIGINT AS profit, profit / nullif(net_revenue, 0) AS margin
FROM ledger GROUP BY product_code
