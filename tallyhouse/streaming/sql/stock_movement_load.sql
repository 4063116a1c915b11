SELECT move_hash, issued_date, sku, branch_code, document_code,
    CASE WHEN import_quantity > 0 THEN 'IN' WHEN export_quantity > 0 THEN 'OUT' ELSE 'ZERO' END AS direction,
    coalesce(import_quantity, 0) - coalesce(export_quantity, 0) AS quantity_delta, cost_amount
FROM current_moves
WHERE quantity_delta <> 0
