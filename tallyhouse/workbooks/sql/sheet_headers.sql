-- The header row of every sheet that has one.
SELECT source_file, sheet, row_no AS header_row, list_transform(c, lambda cell: coalesce(cell.txt, '')) AS headers
FROM typed_sheet_rows
QUALIFY row_no = CASE
    WHEN folder = 'sales_ledger' THEN 4
    WHEN folder <> 'settlement' THEN 1
    WHEN sheet = 'income' THEN 3
    WHEN sheet = 'service_fees' THEN 2
    ELSE min(row_no) FILTER (c[1].txt = 'Adjustment details') OVER (PARTITION BY source_file, sheet) + 1
END
