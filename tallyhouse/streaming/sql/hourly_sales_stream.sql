WITH sales AS (
    SELECT order_date, hour(timezone('Etc/GMT-7', created_on)) AS order_hour, net
    FROM scoped_orders
    WHERE scope_sales AND is_active AND order_date IS NOT NULL
), hourly AS (
    SELECT order_date AS sale_date, h::INT AS sale_hour, count(*) FILTER (order_hour = h) AS order_count,
        coalesce(sum(net) FILTER (order_hour = h), 0) AS net_revenue,
        coalesce(sum(net) FILTER (order_hour <= h), 0) AS running_revenue
    FROM (SELECT *, unnest(range(24)) AS h FROM sales)
    GROUP BY order_date, h
)
SELECT this_day.*, coalesce(day_before.running_revenue, 0) AS prior_day_running
FROM hourly this_day
LEFT JOIN hourly day_before ON day_before.sale_date = this_day.sale_date - 1
    AND day_before.sale_hour = this_day.sale_hour
