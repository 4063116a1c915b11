SELECT 'fact_orders' AS mart, count(*) AS row_count, coalesce(sum(net_revenue), 0)::DOUBLE AS amount FROM fact_orders
UNION ALL SELECT 'fact_order_lines', count(*), coalesce(sum(net_revenue), 0) FROM fact_order_lines
UNION ALL SELECT 'return_allocation', count(*), coalesce(sum(refund), 0) FROM return_allocation
UNION ALL SELECT 'customer_metrics_refresh', count(*), coalesce(sum(lifetime_value), 0) FROM customer_metrics_refresh
UNION ALL SELECT 'customer_segments', count(*), NULL FROM customer_segments
UNION ALL SELECT 'customer_preferences', count(*), NULL FROM customer_preferences
UNION ALL SELECT 'customer_benchmarks', count(*), NULL FROM customer_benchmarks
UNION ALL SELECT 'customer_status_snapshots', count(*), NULL FROM customer_status_snapshots
UNION ALL SELECT 'cohort_retention', count(*), coalesce(sum(revenue), 0) FROM cohort_retention
UNION ALL SELECT 'retention_waterfall', count(*), coalesce(sum(customer_count), 0) FROM retention_waterfall
UNION ALL SELECT 'customer_action_queue', count(*), coalesce(sum(value_at_stake), 0) FROM customer_action_queue
UNION ALL SELECT 'supply_reorder_queue', count(*), NULL FROM supply_reorder_queue
UNION ALL SELECT 'sku_sales_monthly', count(*), coalesce(sum(net_revenue), 0) FROM sku_sales_monthly
UNION ALL SELECT 'sku_economics_monthly', count(*), coalesce(sum(cogs), 0) FROM sku_economics_monthly
UNION ALL SELECT 'inventory_health', count(*), coalesce(sum(stock_value), 0) FROM inventory_health
UNION ALL SELECT 'product_health_classes', count(*), coalesce(sum(stock_value), 0) FROM product_health_classes
UNION ALL SELECT 'product_action_queue', count(*), coalesce(sum(value_at_stake), 0) FROM product_action_queue
UNION ALL SELECT 'deadstock_target_queue', count(*), coalesce(sum(quantity), 0) FROM ranked_clearance_targets
UNION ALL SELECT 'price_history', count(*), NULL FROM price_history
UNION ALL SELECT 'stock_balance_intervals', count(*), NULL FROM stock_balance_intervals
UNION ALL SELECT 'cogs_reconciliation', count(*), coalesce(sum(stock_cost), 0) FROM cogs_reconciliation
UNION ALL SELECT 'marketplace_settlement', count(*), coalesce(sum(settlement), 0) FROM marketplace_settlement
UNION ALL SELECT 'overhead_allocation', count(*), coalesce(sum(amount), 0) FROM overhead_allocation
UNION ALL SELECT 'order_cost_ledger', count(*), coalesce(sum(amount), 0) FROM order_cost_ledger
UNION ALL SELECT 'order_economics', count(*), coalesce(sum(channel_profit), 0) FROM order_economics
UNION ALL SELECT 'customer_economics', count(*), coalesce(sum(lifetime_contribution), 0) FROM customer_economics
UNION ALL SELECT 'account_balances_monthly', count(*), coalesce(sum(debit), 0) FROM account_balances_monthly
UNION ALL SELECT 'cash_flow_statement', count(*), coalesce(sum(inflow), 0) FROM cash_flow_statement
UNION ALL SELECT 'budget_vs_actual', count(*), coalesce(sum(actual), 0) FROM budget_vs_actual
UNION ALL SELECT 'cash_forecast', count(*), NULL FROM cash_forecast
