-- The marketplace statement rows as last imported.
SELECT * FROM payout_rows
QUALIFY row_number() OVER (
    PARTITION BY order_code, row_kind,
        CASE WHEN row_kind = 'adjustment' THEN (payout_date, adjustment_type, adjustment_amount) END
    ORDER BY ingested_at DESC, source_file DESC, row_no DESC
) = 1
