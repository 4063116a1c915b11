WITH costs AS (
    SELECT account, period_month, sum(debit) - coalesce(sum(credit) FILTER (offset_account <> '911'), 0) AS cost
    FROM current_journal GROUP BY ALL
), classed AS (
    SELECT period_month, cost, k.treatment, k.pool, k.base_metric
    FROM costs c JOIN (SELECT config_no, overhead_class.* FROM config_rows) k ON starts_with(c.account, k.account)
        AND period_month BETWEEN coalesce(valid_from, period_month) AND coalesce(valid_to, period_month)
    QUALIFY row_number() OVER (PARTITION BY c.account, period_month ORDER BY length(k.account) DESC, config_no) = 1
), bases AS (
    SELECT order_id, order_month AS period_month, unnest(['net_revenue', 'order_count']) AS base_metric,
        unnest([coalesce(net, 0), 1]) AS base
    FROM current_orders
    WHERE order_month IS NOT NULL AND (status = 'completed' OR list_count([s.shipped_on FOR s IN shipments]) > 0)
), pools AS (
    SELECT pool, base_metric, period_month, sum(cost)::DOUBLE AS cost,
        coalesce(any_value(summed), 0)::DOUBLE AS total_base
    FROM classed
    LEFT JOIN (SELECT period_month, base_metric, sum(base) AS summed FROM bases
    GROUP BY ALL) USING (period_month, base_metric)
    WHERE starts_with(treatment, 'keep_') AND period_month < DATE '2026-06-01'
    GROUP BY ALL
), estimates AS (
    SELECT pool, base_metric, sum(cost) AS cost, sum(total_base) AS total_base
    FROM (SELECT * FROM pools QUALIFY row_number()
        OVER (PARTITION BY pool, base_metric ORDER BY period_month DESC) <= 3)
    GROUP BY ALL
)
SELECT order_id, pool, base_metric, cost * base::DOUBLE / nullif(total_base, 0) AS amount, false AS is_estimated
FROM bases JOIN pools USING (period_month, base_metric)
UNION ALL
SELECT order_id, pool, base_metric, cost * base::DOUBLE / total_base, true
FROM bases JOIN estimates USING (base_metric)
WHERE period_month >= DATE '2026-06-01' AND total_base > 0
