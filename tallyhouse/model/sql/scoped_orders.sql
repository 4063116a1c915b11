-- Current orders with their channel format and reporting scopes.
SELECT o.*, s.channel_format,
    c.customer_id IS NOT NULL AS is_known,
    coalesce(s.channel_format NOT IN ('System', 'CrossBorder', 'Other'), false) AS scope_sales,
    scope_sales AND coalesce(c.customer_type, 'RETAIL') = 'RETAIL' AND s.channel_format <> 'B2B' AS scope_retail,
    scope_sales AND (coalesce(c.customer_type, '') IN ('WHOLESALE', 'PARTNER') OR s.channel_format = 'B2B') AS scope_b2b
FROM current_orders o
LEFT JOIN order_sources s ON s.source_code = o.source_code
LEFT JOIN current_customers c ON c.customer_id = o.customer_id
