WITH daily AS (
    SELECT sku, branch_code, issued_date AS valid_from,
        last(onhand ORDER BY issued_at, move_hash) FILTER (onhand IS NOT NULL) AS onhand,
        last(unit_cost ORDER BY issued_at, move_hash) FILTER (unit_cost IS NOT NULL) AS unit_cost
    FROM current_moves WHERE sku IS NOT NULL AND branch_code IS NOT NULL GROUP BY ALL
)
SELECT sku, branch_code, valid_from,
    lead(valid_from - 1, 1, DATE '9999-12-31') OVER (PARTITION BY sku, branch_code ORDER BY valid_from) AS valid_to,
    onhand, unit_cost, valid_to = DATE '9999-12-31' AS is_current, coalesce(onhand < 0, false) AS is_negative
FROM daily
