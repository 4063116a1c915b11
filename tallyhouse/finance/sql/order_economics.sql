SELECT order_id, net AS net_revenue, cogs,
    CASE WHEN cogs IS NULL THEN 'missing' WHEN cogs = 0 THEN 'zero_cost' ELSE 'covered' END AS coverage,
    gross_profit, fees, channel_profit, overhead, channel_profit - overhead AS loaded_profit, return_amount
FROM order_profits
LEFT JOIN (SELECT order_id, sum(amount) AS overhead FROM overhead_allocation GROUP BY ALL) USING (order_id)
