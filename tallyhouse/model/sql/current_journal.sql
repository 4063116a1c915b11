-- The account ledger as last imported.
SELECT *, date_trunc('month', posting_date)::DATE AS period_month FROM journal_lines
QUALIFY row_number() OVER (
    PARTITION BY account, posting_date, voucher_no, offset_account, debit, credit
    ORDER BY ingested_at DESC, source_file DESC, row_no DESC
) = 1
