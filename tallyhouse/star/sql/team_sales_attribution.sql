SELECT team, order_month, count(*) AS order_count, coalesce(sum(net), 0) AS net_revenue,
    count(DISTINCT seller) AS sellers
FROM current_orders JOIN order_teams USING (order_id)
WHERE is_active AND order_date IS NOT NULL
GROUP BY ALL
