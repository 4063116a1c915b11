WITH tagged AS (
    SELECT order_id, arg_min(s.source_code, s.config_no) AS by_tag
    FROM (SELECT order_id, unnest(tags) AS tag FROM current_orders) JOIN order_sources s ON contains(tag, s.mapping_tag)
    GROUP BY ALL
)
SELECT order_id, coalesce(s.source_code, 'Unknown') AS source_code,
    CASE
        WHEN s.source_code IS NULL THEN 'Unknown'
        WHEN per_branch THEN source_name || ' - ' || coalesce(branch_name, 'Unknown Location')
        ELSE source_name
    END AS channel_name,
    CASE
        WHEN channel_format IN ('Marketplace', 'Social', 'Web') THEN 'Online-Ecommerce'
        WHEN channel_format IN ('Retail', 'B2B', 'Direct') THEN 'Offline'
        ELSE 'Internal'
    END AS channel_category,
    coalesce(channel_format, 'Other') NOT IN ('System', 'CrossBorder', 'Other') AS is_sales_channel,
    coalesce(channel_format, '') IN ('Marketplace', 'CrossBorder') AS is_marketplace
FROM current_orders o
LEFT JOIN tagged USING (order_id)
LEFT JOIN order_sources s ON s.source_code = coalesce(by_tag, o.source_code)
LEFT JOIN branches USING (branch_code)
