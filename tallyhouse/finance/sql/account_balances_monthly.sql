WITH monthly AS (
    SELECT account, period_month, max(opening_balance) AS opening_balance, sum(debit)::BIGINT AS debit,
        sum(credit)::BIGINT AS credit,
        last(debit_balance - credit_balance ORDER BY posting_date, voucher_no NULLS FIRST, ingested_at, source_file,
            row_no)
            AS closing_balance,
        count(*) AS line_count
    FROM current_journal GROUP BY ALL
)
SELECT monthly.*, account[1] AS account_class, from_text AS parent_account, to_text AS parent_name,
    account[:3] IN ('111', '112') AS is_cash
FROM monthly
LEFT JOIN list_entries ON list_name = 'account_name' AND length(from_text) >= 3 AND starts_with(account, from_text)
    AND account <> from_text
QUALIFY row_number() OVER (PARTITION BY account, period_month ORDER BY length(from_text) DESC) = 1
