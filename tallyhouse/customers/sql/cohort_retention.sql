WITH members AS (
    SELECT customer_id, entry_month,
        unnest(['entry_month', 'entry_source', 'entry_sku', 'entry_category', 'basket', 'value_band', 'sku_source',
            'basket_band']) AS axis,
        unnest([strftime(entry_month, '%Y-%m'), entry_source, entry_sku, entry_category, basket, value_band,
            entry_sku || '|' || entry_source, basket || '|' || value_band]) AS cohort
    FROM customer_entry_attributes
), bought AS (
    SELECT axis, cohort, customer_id, total, order_month, date_diff('month', entry_month, order_month) AS age
    FROM members JOIN scoped_orders USING (customer_id)
    WHERE is_purchase AND scope_sales
), cohorts AS (
    SELECT axis, cohort, count(DISTINCT customer_id) AS cohort_size, sum(total) FILTER (age = 0) AS entry_revenue,
        count(DISTINCT customer_id) FILTER (age > 0) AS repeaters
    FROM bought GROUP BY ALL
), cells AS (
    SELECT axis, cohort, 'relative' AS period_kind, age::VARCHAR AS period_label, count(DISTINCT customer_id) AS buyers,
        coalesce(sum(total), 0) AS revenue
    FROM bought WHERE age <= 24 GROUP BY ALL
    UNION ALL
    SELECT axis, cohort, 'calendar', strftime(order_month, '%Y-%m'), count(DISTINCT customer_id),
        coalesce(sum(total), 0)
    FROM bought GROUP BY ALL
)
SELECT axis, cohort, period_kind, period_label, cohort_size, buyers, buyers / cohort_size AS retention, revenue,
    revenue::DOUBLE / nullif(entry_revenue, 0)::DOUBLE AS revenue_retention, repeaters / cohort_size AS repeat_rate
FROM cells JOIN cohorts USING (axis, cohort)
WHERE cohort_size >= 10
