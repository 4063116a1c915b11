SELECT window_name, window_start, window_end, count(cogs) AS orders_with_cogs,
    100 * count(cogs) / nullif(count(order_id), 0) AS cogs_coverage_pct,
    coalesce(sum(net) FILTER (cogs IS NOT NULL), 0) AS net_sales_with_cogs, sum(o.gross_profit) AS gross_profit,
    100 * sum(o.gross_profit) / nullif(net_sales_with_cogs, 0)::DOUBLE AS gross_margin_pct,
    sum(channel_profit) AS channel_net_profit
FROM weekly_report_windows
LEFT JOIN order_profits o ON scope_sales AND is_active AND order_date BETWEEN window_start AND window_end
GROUP BY window_name, window_start, window_end
