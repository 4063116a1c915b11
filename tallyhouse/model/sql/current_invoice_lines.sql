-- The sales ledger as last imported.
SELECT * FROM invoice_lines
QUALIFY row_number() OVER (PARTITION BY voucher_no, line_no ORDER BY ingested_at DESC, source_file DESC,
    row_no DESC) = 1
