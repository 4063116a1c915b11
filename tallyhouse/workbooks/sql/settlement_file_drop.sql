WITH accepted AS (
    SELECT source_file FROM sheet_headers
    WHERE sheet = 'income' AND list_has_all(headers, ['Row type', 'Order code', 'Payout date'])
    INTERSECT
    SELECT source_file FROM sheet_headers
    WHERE sheet = 'service_fees' AND list_has_all(headers, ['Order code', 'Infra fee', 'Voucher fee'])
), statement_rows AS (
    SELECT *, f['Order code'].txt AS order_code FROM headed_rows JOIN accepted USING (source_file)
    WHERE folder = 'settlement' AND order_code IS NOT NULL
), extras AS (
    SELECT order_code,
        last(coalesce(f['Infra fee'].num, 0) + coalesce(f['Voucher fee'].num, 0) ORDER BY source_file, row_no)
            FILTER (sheet = 'service_fees') AS fees,
        list(DISTINCT {day: f['Date'].txt, kind: f['Type'].txt, amount: f['Amount'].num})
            FILTER (sheet = 'adjustments') AS adjusted,
        count(DISTINCT f['Sku'].txt) FILTER (sheet = 'income' AND f['Row type'].txt = 'Sku') AS item_count
    FROM statement_rows GROUP BY order_code
)
SELECT order_code, source_file, f['Payout date'].day AS payout_date, coalesce(f['Paid amount'].num, 0) AS paid_amount,
    coalesce(f['Fixed fee'].num, 0) AS fixed_fee,
    coalesce(f[if('Payment fee' IN headers, 'Payment fee', 'Processing fee')].num, 0) AS payment_fee,
    coalesce(f['VAT'].num, 0) AS vat, coalesce(fees, 0) AS service_fees,
    coalesce(list_sum(list_transform(adjusted, lambda a: a.amount)), 0)::BIGINT AS adjustments, item_count
FROM statement_rows JOIN extras USING (order_code)
WHERE sheet = 'income' AND f['Row type'].txt = 'Order'
QUALIFY row_number() OVER (PARTITION BY order_code ORDER BY source_file DESC, row_no DESC) = 1
