WITH monthly AS (
    SELECT source_code, order_month, sum(channel_profit) AS profit,
        [sum(total + coalesce(total_discount, 0))::DOUBLE, -sum(total_discount)::DOUBLE, -sum(total_tax)::DOUBLE,
            -sum(cogs),
            sum(fees)::DOUBLE, profit] AS amounts
    FROM order_profits
    WHERE scope_sales AND is_active AND order_date IS NOT NULL AND channel_profit IS NOT NULL
    GROUP BY source_code, order_month
)
SELECT source_code, order_month, unnest([1, 2, 3, 4, 5, 6]) AS step_no,
    unnest(['gross', 'discount', 'tax', 'cogs', 'fees', 'profit']) AS step,
    unnest([coalesce(a, 0) FOR a IN amounts]) AS amount,
    profit < -1e-7 AS is_loss
FROM monthly
