SELECT order_id, line_pos, sku, quantity, order_date, line_net AS net_revenue, category,
    coalesce(brand, 'Unknown') AS brand, channel_name, channel_category, team, seller,
    coalesce(branch_name, 'Unknown') AS branch_name,
    coalesce(nullif(trim(ship_to.province, ' '), ''), 'Unknown') AS province,
    coalesce(customer_type, 'RETAIL') AS customer_type, coalesce(value_group, 'BRONZE') AS value_group,
    is_active AND scope_sales AS scope_sales, is_active AND scope_retail AS scope_retail,
    is_active AND scope_b2b AS scope_b2b
FROM order_lines JOIN order_channel_assignment USING (order_id) JOIN order_teams USING (order_id)
LEFT JOIN dim_products USING (sku) LEFT JOIN branches USING (branch_code)
LEFT JOIN customer_profiles USING (customer_id)
