-- The ledger lines that moved cash.
SELECT period_month, offset_account, if(debit > 0, 'inflow', 'outflow') AS direction,
    if(debit > 0, debit, credit) AS amount,
    coalesce(offset_account[:3] IN ('111', '112'), false) AS is_internal,
    coalesce((SELECT arg_max(to_text, length(from_text)) FROM list_entries
        WHERE list_name = 'cash_line' AND starts_with(offset_account, from_text)), 'Other') AS cash_line
FROM current_journal
WHERE account[:3] IN ('111', '112') AND debit + credit > 0
