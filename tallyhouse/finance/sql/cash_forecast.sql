WITH ahead AS (
    SELECT plan_month, coalesce(sum(planned) FILTER (direction = 'inflow'), 0)::BIGINT AS inflow,
        coalesce(sum(planned) FILTER (direction = 'outflow'), 0)::BIGINT AS outflow
    FROM budget_rows WHERE plan_month > (SELECT max(period_month) FROM closing_cash) GROUP BY ALL
)
SELECT period_month, 'actual' AS row_type, NULL::BIGINT AS planned_inflow, NULL::BIGINT AS planned_outflow, balance
FROM closing_cash
UNION ALL
SELECT plan_month, 'forecast', inflow, outflow,
    (SELECT arg_max(balance, period_month) FROM closing_cash) + sum(inflow - outflow) OVER (ORDER BY plan_month)::BIGINT
FROM ahead
