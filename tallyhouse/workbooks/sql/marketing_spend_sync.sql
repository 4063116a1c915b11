SELECT source_file, sheet, row_no,
    CASE
        WHEN regexp_full_match(f['Date'].txt, '\d\d?/\d\d?') THEN try_strptime(f['Date'].txt || '/2026', '%d/%m/%Y')
        WHEN regexp_full_match(f['Date'].txt, '\d\d?/\d\d?/\d{4}') THEN try_strptime(f['Date'].txt, '%d/%m/%Y')
    END::DATE AS spend_date,
    (SELECT to_text FROM list_entries
        WHERE list_name = 'spend_category' AND from_text = f['Category'].txt) AS spend_code,
    (SELECT arg_min(source_code, config_no) FROM order_sources WHERE source_name = f['Channel'].txt) AS source_code,
    coalesce(abs(f['Amount'].num), 0) AS amount, coalesce(abs(f['Clicks'].num), 0) AS click_count,
    coalesce(abs(f['Impressions'].num), 0) AS impressions
FROM headed_rows
WHERE folder = 'ad_spend' AND spend_date IS NOT NULL
