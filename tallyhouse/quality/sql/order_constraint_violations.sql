WITH checked AS (
    SELECT order_id, [
        if(order_code IS NULL, 'missing_code', NULL),
        if(created_on IS NULL, 'missing_date', NULL),
        if(total IS NULL, 'missing_total', NULL),
        if(count(order_code) OVER (PARTITION BY order_code) > 1, 'duplicate_code', NULL),
        if(status IN ('draft', 'finalized', 'completed', 'archived', 'cancelled'), NULL, 'bad_status'),
        if(customer_id IS NOT NULL AND NOT is_known, 'unknown_customer', NULL),
        if(source_code IS NOT NULL AND source_code NOT IN (SELECT source_code FROM order_sources), 'unknown_source',
            NULL),
        if(branch_code IS NOT NULL AND branch_code NOT IN (SELECT branch_code FROM branches), 'unknown_branch', NULL),
        if(list_unique([l.line_id FOR l IN line_items]) < list_count([l.line_id FOR l IN line_items]), 'duplicate_line',
            NULL),
        CASE
            WHEN total = 0 AND total_discount > 0 THEN 'fully_discounted' WHEN net < 0 THEN 'negative_revenue'
            WHEN total_discount > gross THEN 'discount_above_gross'
            WHEN status = 'completed' AND coalesce(payment_status, '') <> 'paid' THEN 'completed_unpaid'
            WHEN payment_status = 'refunded' THEN 'refunded'
        END
    ] AS failed
    FROM scoped_orders
)
SELECT order_id, unnest(list_filter(failed, lambda name: name IS NOT NULL)) AS check_name FROM checked
