SELECT order_id, md5(if(is_known, customer_id::VARCHAR, 'Unknown')) AS customer_key,
    md5(coalesce(b.branch_code, 'Unknown')) AS branch_key,
    coalesce(strftime(order_date, '%Y%m%d')::INT, 19000101) AS date_key,
    strftime(timezone('Etc/GMT-7', created_on), '%H%M')::INT AS time_key,
    gross AS gross_revenue, net AS net_revenue, list_min([s.shipped_on FOR s IN shipments]) AS first_shipped_at,
    date_diff('hour', timezone('UTC', created_on), timezone('UTC', completed_on)) AS hours_to_complete,
    is_active, scope_sales, scope_retail, scope_b2b
FROM scoped_orders o LEFT JOIN branches b ON b.branch_code = o.branch_code
