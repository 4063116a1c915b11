-- Current orders with the costs, fees and returns of the codes that name them.
WITH by_order AS (
    SELECT order_id,
        (SELECT sum(coalesce(stock_cost, ledger_cost)) FROM cogs_reconciliation c
            WHERE c.order_code = n.order_code) AS cogs,
        (SELECT sum(total_amount) FROM current_returns r WHERE r.order_code = n.order_code) AS refunds,
        order_code IN (SELECT order_code FROM current_returns) AS has_return,
        platform_fees + service_fees + taxes AS fees, settlement
    FROM named_orders n LEFT JOIN marketplace_settlement USING (order_code)
)
SELECT *, net::DOUBLE - cogs AS gross_profit, gross_profit + coalesce(fees, 0) AS channel_profit,
    coalesce(refunds, 0) AS return_amount
FROM scoped_orders LEFT JOIN by_order USING (order_id)
