WITH imported AS (
    SELECT f['Voucher'].txt AS voucher_no,
        row_number() OVER (PARTITION BY source_file, voucher_no ORDER BY sheet, row_no)::INT AS line_no,
        f['Posting date'].day AS posting_date, f['Product'].txt AS product_code, f['Promo'].txt IS NOT NULL AS is_promo,
        f['Quantity'].num AS quantity, f['Revenue'].num AS revenue_gross, f['Cost'].num AS cogs_amount,
        if(regexp_full_match(f['Invoice'].txt, '\d{1,7}'), lpad(f['Invoice'].txt, 8, '0'), f['Invoice'].txt)
            AS invoice_no,
        source_file
    FROM headed_rows
    WHERE folder = 'sales_ledger' AND list_has_all(headers, ['Voucher', 'Product', 'Revenue', 'Cost'])
        AND voucher_no IS NOT NULL AND coalesce(first_cell, '') NOT LIKE 'Grand total%'
)
SELECT * FROM imported
QUALIFY source_file = max(source_file) OVER (PARTITION BY voucher_no, line_no)
UNION ALL
SELECT voucher_no, line_no, posting_date, product_code, is_promo, quantity, revenue_gross, cogs_amount, NULL,
    source_file
FROM current_invoice_lines ANTI JOIN imported USING (voucher_no, line_no)
