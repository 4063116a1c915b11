WITH figures AS (
    SELECT branch_code,
        (SELECT coalesce(sum(gross), 0) FROM scoped_orders o
            WHERE o.branch_code = b.branch_code AND scope_sales AND is_active
            AND order_date BETWEEN DATE '2026-06-01' AND DATE '2026-06-17') AS actual,
        (SELECT sum(target_value)::BIGINT FROM target_sheet_sync
            WHERE (branch, cycle_type, metric, staff, sku) = (b.branch_code, 'monthly', 'gmv', 'ALL', 'ALL')
            AND DATE '2026-06-17' BETWEEN cycle_start AND cycle_end) AS goal
    FROM branches b
)
SELECT *, coalesce(actual::DOUBLE / goal, 0) AS attainment, actual::DOUBLE / (goal * 17 / 30) AS pace,
    actual::DOUBLE * 30 / 17 AS forecast, if(goal IS NULL, NULL, greatest(goal - actual, 0)::DOUBLE / 13) AS daily_need
FROM figures
