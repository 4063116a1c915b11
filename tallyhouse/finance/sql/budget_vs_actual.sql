WITH items AS (
    SELECT plan_month AS period_month, direction, coalesce(account, line_name) AS item, max(account) AS prefix,
        coalesce(sum(planned), 0) AS budgeted
    FROM budget_rows WHERE item_type = 'recurring' GROUP BY ALL
), actuals AS (
    SELECT f.period_month, f.direction, coalesce(i.item, offset_account) AS item, sum(amount) AS flowed
    FROM cash_flows f
    LEFT JOIN items i ON i.period_month = f.period_month AND i.direction = f.direction
        AND if(prefix IS NULL, i.item = cash_line, starts_with(offset_account, prefix))
    WHERE NOT is_internal AND offset_account IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT period_month, direction, item, coalesce(budgeted, 0)::BIGINT AS planned, coalesce(flowed, 0)::BIGINT AS actual,
    actual - planned AS variance, actual / nullif(planned, 0) AS attainment,
    CASE WHEN flowed IS NULL THEN 'budget_only' WHEN budgeted IS NULL THEN 'actual_only' ELSE 'both' END AS coverage
FROM items FULL JOIN actuals USING (period_month, direction, item)
