-- The cash at the end of each month with lines on a cash account.
SELECT period_month, coalesce(sum(closing_balance), 0)::BIGINT AS balance
FROM account_balances_monthly WHERE is_cash GROUP BY ALL
