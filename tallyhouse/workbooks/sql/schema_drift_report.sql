WITH sheets AS (
    SELECT source_file, sheet, folder, header_row,
        list_transform(coalesce(headers, []), lambda h: if(h = 'Processing fee', 'Payment fee', h)) AS found,
        string_split(CASE if(folder = 'settlement', folder || '/' || sheet, folder)
            WHEN 'settlement/income' THEN 'Row type,Order code,Payout date,Sku,Paid amount,Fixed fee,Payment fee,VAT'
            WHEN 'settlement/service_fees' THEN 'Order code,Infra fee,Voucher fee'
            WHEN 'settlement/adjustments' THEN 'Order code,Date,Type,Amount'
            WHEN 'sales_ledger'
                THEN 'Posting date,Voucher,Invoice,Product,Promo,Quantity,Revenue,Discount,Cost account,Cost'
            WHEN 'targets' THEN 'Start,Cycle,Repeat until,Metric,Branch,Staff,Sku,Value'
            WHEN 'team_members' THEN 'Staff,Team,From,To'
            WHEN 'export_prices' THEN 'Sku,From,Price,Price with VAT'
            WHEN 'ad_spend' THEN 'Date,Category,Channel,Amount,Clicks,Impressions'
        END, ',') AS declared
    FROM (SELECT DISTINCT source_file, sheet, folder FROM typed_sheet_rows WHERE source_file LIKE '%/%')
    LEFT JOIN sheet_headers USING (source_file, sheet)
), placed AS (
    SELECT *, list_position(declared, column_name) AS expected_position,
        list_position(found, column_name) AS actual_position
    FROM (SELECT *, unnest(list_distinct(declared || found)) AS column_name FROM sheets WHERE declared IS NOT NULL)
    WHERE column_name <> ''
), counted AS (
    SELECT p.source_file, p.sheet, column_name, expected_position, actual_position,
        count(*) FILTER (c[actual_position].txt <> '-') AS filled,
        count(*) FILTER (c[actual_position].txt <> '-' AND expected_position IS NOT NULL AND CASE
            WHEN column_name IN ('Start', 'Repeat until', 'From', 'To', 'Payout date', 'Posting date')
                OR column_name = 'Date' AND p.folder <> 'ad_spend' THEN c[actual_position].day IS NULL
            WHEN column_name IN ('Quantity', 'Revenue', 'Discount', 'Cost', 'Value', 'VAT', 'Clicks', 'Impressions')
                OR regexp_matches(column_name, '(?i)amount|fee|price') THEN c[actual_position].num IS NULL
        END) AS lost_values
    FROM placed p LEFT JOIN typed_sheet_rows r ON r.source_file = p.source_file AND r.sheet = p.sheet
        AND row_no > header_row AND NOT (r.folder = 'sales_ledger' AND coalesce(c[1].txt, '') LIKE 'Grand total%')
    GROUP BY ALL
)
SELECT *, CASE
    WHEN actual_position IS NULL THEN 'missing' WHEN expected_position IS NULL THEN 'extra'
    WHEN lost_values > 0 THEN 'retyped' WHEN actual_position <> expected_position THEN 'moved' ELSE 'ok'
END AS drift
FROM counted
