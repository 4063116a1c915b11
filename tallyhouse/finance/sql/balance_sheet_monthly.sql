WITH sheets AS (
    SELECT period_month,
        coalesce(sum(closing_balance) FILTER (account LIKE '1%'), 0)::BIGINT AS current_assets,
        coalesce(sum(closing_balance) FILTER (account LIKE '2%'), 0)::BIGINT AS non_current_assets,
        coalesce(sum(closing_balance) FILTER (is_cash), 0)::BIGINT AS cash,
        coalesce(sum(closing_balance) FILTER (account LIKE '15%'), 0)::BIGINT AS inventory,
        coalesce(sum(closing_balance) FILTER (account LIKE '131%'), 0)::BIGINT AS receivables,
        -coalesce(sum(closing_balance) FILTER (account LIKE '3%' AND account NOT LIKE '34%'), 0)::BIGINT
            AS current_liabilities,
        -coalesce(sum(closing_balance) FILTER (account LIKE '34%'), 0)::BIGINT AS non_current_liabilities,
        -coalesce(sum(closing_balance) FILTER (account LIKE '4%'), 0)::BIGINT AS equity
    FROM account_balances_monthly WHERE account_class BETWEEN '1' AND '8'
    GROUP BY ALL HAVING count(closing_balance) > 0
), sold AS (
    SELECT period_month, count(*) OVER latest AS months, avg(sum(credit)) OVER latest AS mean_revenue
    FROM account_balances_monthly WHERE account LIKE '511%' GROUP BY period_month
    WINDOW latest AS (ORDER BY period_month ROWS 11 PRECEDING)
)
SELECT sheets.*, current_assets / nullif(current_liabilities, 0) AS current_ratio,
    (current_assets - inventory) / nullif(current_liabilities, 0) AS quick_ratio,
    months::INT AS revenue_months, receivables::DOUBLE * 365 / nullif(12 * mean_revenue, 0) AS dso_days
FROM sheets LEFT JOIN sold USING (period_month)
