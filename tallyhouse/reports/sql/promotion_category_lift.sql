SELECT category, coalesce(sum(quantity) FILTER (NOT is_recent), 0)::BIGINT AS prior_units,
    coalesce(sum(quantity) FILTER (is_recent), 0)::BIGINT AS recent_units,
    coalesce(sum(quantity) FILTER (is_recent AND discount > 0), 0) / nullif(recent_units, 0) AS promoted_share,
    recent_units / nullif(prior_units, 0) - 1 AS unit_change
FROM (SELECT *, order_date >= DATE '2026-05-18' AS is_recent FROM order_lines) JOIN catalogue USING (sku)
WHERE is_active AND scope_retail AND category IS NOT NULL
    AND order_date BETWEEN DATE '2026-04-18' AND DATE '2026-06-16'
GROUP BY category
