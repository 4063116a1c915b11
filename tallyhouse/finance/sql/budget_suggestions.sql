WITH items AS (
    SELECT line_name, direction, item_type, max(account) AS account, max(goal) AS goal, max(goal_month) AS goal_month,
        max(plan_month) AS last_month, coalesce(sum(planned), 0)::BIGINT AS saved
    FROM budget_rows GROUP BY ALL
), lined AS (
    SELECT *, if(goal > saved, goal - saved, 0) AS missing,
        if(account IS NULL, line_name, coalesce((SELECT arg_max(to_text, length(from_text)) FROM list_entries
            WHERE list_name = 'cash_line' AND starts_with(account, from_text)), 'Other')) AS cash_line
    FROM items
), recent AS (
    SELECT direction, cash_line, sum(amount) AS flowed FROM cash_flows
    WHERE NOT is_internal AND offset_account IS NOT NULL AND period_month BETWEEN DATE '2026-04-01'
        AND DATE '2026-06-01'
    GROUP BY ALL
)
SELECT line_name, direction, item_type,
    CASE item_type
        WHEN 'recurring' THEN coalesce(flowed, 0) / 3
        WHEN 'reserve' THEN if(goal IS NULL, NULL, missing / nullif(date_diff('month', last_month, goal_month), 0))
        ELSE if(date_trunc('month', goal_month) = DATE '2026-07-01', NULL, 0)
    END AS suggestion,
    if(item_type = 'reserve', saved, NULL) AS accumulated, if(item_type = 'reserve', missing, NULL) AS gap
FROM lined LEFT JOIN recent USING (direction, cash_line)
