SELECT source_code, order_month, count(*) AS settled_orders, coalesce(sum(gross), 0) AS gross_revenue,
    -sum(fees)::BIGINT AS charged, coalesce(sum(settlement), 0)::BIGINT AS paid_out,
    charged / nullif(gross_revenue, 0)::DOUBLE AS fee_rate, paid_out / nullif(gross_revenue, 0)::DOUBLE AS payout_rate
FROM order_profits
WHERE scope_sales AND is_active AND order_date IS NOT NULL AND fees IS NOT NULL
GROUP BY source_code, order_month
