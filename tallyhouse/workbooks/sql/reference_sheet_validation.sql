SELECT source_file, sheet, row_no, subject, problems,
    CASE
        WHEN problems <> [] OR next_from IS NULL THEN NULL
        WHEN valid_to IS NULL OR valid_to >= next_from THEN 'overlap'
        WHEN valid_to + 1 < next_from THEN 'gap'
    END AS interval_issue
FROM (
    SELECT *, lead(valid_from) OVER (PARTITION BY subject, problems ORDER BY valid_from, source_file, sheet, row_no)
        AS next_from
    FROM membership_rows
)
UNION ALL
SELECT source_file, sheet, row_no, upper(f['Sku'].txt),
    list_where(['From', 'Price', 'Sku'],
        [f['From'].day IS NULL, coalesce(f['Price'].num, 0) <= 0, f['Sku'].txt IS NULL]), NULL
FROM headed_rows
WHERE folder = 'export_prices'
