SELECT customer_id, count(*) AS active_orders, count(cogs) AS costed_orders, count(cogs) / count(*) AS coverage,
    sum(gross_profit) AS lifetime_gross_profit, sum(channel_profit) AS lifetime_contribution,
    sum(channel_profit) < -1e-7 AS is_negative, sum(return_amount) AS returned
FROM order_profits WHERE is_active AND customer_id IS NOT NULL GROUP BY ALL
