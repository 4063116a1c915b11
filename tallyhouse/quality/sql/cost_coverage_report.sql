SELECT order_month, count(*) AS order_count, count(cogs + fees) AS with_both, count(cogs) - with_both AS cost_only,
    count(fees) - with_both AS fees_only, order_count - with_both - cost_only - fees_only AS with_neither,
    coalesce(sum(net) FILTER (cogs IS NULL), 0) AS uncosted_revenue, count(cogs) / order_count AS cost_rate,
    count(*) FILTER (list_count(shipments) > 0) / order_count AS shipment_rate,
    count(*) FILTER (has_return) / order_count AS return_rate
FROM order_profits
WHERE status = 'completed' AND order_month IS NOT NULL
GROUP BY order_month
