WITH RECURSIVE placed AS (
    SELECT source_file, sheet AS book, row_no, c,
        last_value(if(c[1].txt LIKE 'Account:%', trim(c[1].txt[9:], ' '), NULL) IGNORE NULLS)
            OVER (PARTITION BY source_file, sheet ORDER BY row_no) AS account
    FROM typed_sheet_rows
    WHERE folder = 'account_ledger' AND row_no >= 5
), ledger AS (
    SELECT source_file, book, row_no, account, c[1].day AS posting_date, c[2].txt AS voucher_no,
        c[4].txt AS offset_account, coalesce(c[5].num, 0) AS debit, coalesce(c[6].num, 0) AS credit,
        coalesce(last_value(if(c[3].txt = 'Opening balance', coalesce(c[7].num, 0) - coalesce(c[8].num, 0), NULL)
            IGNORE NULLS) OVER (of_account ORDER BY row_no), 0) AS opening_balance,
        coalesce(arg_max(debit, row_no) FILTER (c[3].txt = 'Subtotal') OVER of_account
            = sum(debit) FILTER (posting_date IS NOT NULL) OVER of_account, true) AS reconciled
    FROM placed
    WHERE account <> ''
    WINDOW of_account AS (PARTITION BY source_file, book, account)
    QUALIFY posting_date IS NOT NULL
), accounts AS (
    SELECT source_file, book, list({code: account, debits: debits} ORDER BY length(account) DESC) AS waiting
    FROM (SELECT source_file, book, account, sum(debit) AS debits FROM ledger GROUP BY ALL)
    GROUP BY ALL
), walk AS (
    SELECT source_file, book, waiting, waiting[:0] AS survivors FROM accounts
    UNION ALL
    SELECT source_file, book, waiting[2:],
        if(list_sum([s.debits FOR s IN survivors IF starts_with(s.code, waiting[1].code)]) = waiting[1].debits,
            survivors, list_append(survivors, waiting[1]))
    FROM walk
    WHERE len(waiting) > 0
), kept AS (
    SELECT source_file, book, unnest([s.code FOR s IN survivors]) AS account FROM walk WHERE len(waiting) = 0
)
SELECT ledger.* FROM ledger JOIN kept USING (source_file, book, account)
QUALIFY source_file = max(source_file) OVER (PARTITION BY book, date_trunc('month', posting_date))
