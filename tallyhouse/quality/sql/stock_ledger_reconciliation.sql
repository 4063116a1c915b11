WITH captured AS (
    SELECT sku, branch_code, (timezone('Etc/GMT-7', observed_at) - INTERVAL 6 HOUR)::DATE AS business_day,
        observed_at AS captured_at, on_hand
    FROM stock_entries WHERE ingest_method = 'daily_capture'
    QUALIFY row_number() OVER (PARTITION BY sku, branch_code, business_day
        ORDER BY observed_at DESC, record_id DESC) = 1
), ledger AS (
    SELECT * FROM current_moves WHERE move_hash IN (SELECT move_hash FROM stock_movement_load)
)
SELECT c.*, move_hash, onhand AS ledger_on_hand, on_hand - onhand AS difference,
    CASE WHEN onhand IS NULL THEN 'no_ledger_history' WHEN onhand = on_hand THEN 'match' ELSE 'mismatch' END
        AS recon_status
FROM captured c LEFT JOIN ledger m ON m.sku = c.sku AND m.branch_code = c.branch_code AND issued_at <= captured_at
QUALIFY row_number() OVER (PARTITION BY c.sku, c.branch_code, business_day ORDER BY issued_at DESC, move_hash DESC) = 1
