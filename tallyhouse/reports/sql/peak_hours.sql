SELECT isodow(order_date)::INT AS weekday, hour(timezone('Etc/GMT-7', created_on))::INT AS sale_hour,
    count(*) AS order_count, coalesce(sum(net), 0) AS net_revenue
FROM scoped_orders
WHERE scope_sales AND is_active AND order_date IS NOT NULL
GROUP BY ALL
