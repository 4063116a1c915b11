WITH vouchers AS (
    SELECT voucher_code, resolved_id, token, occurred_at FROM resolved_optins JOIN campaigns USING (campaign)
    WHERE resolved_id IS NOT NULL AND outcome <> 'review' AND voucher_code IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY voucher_code, resolved_id ORDER BY occurred_at, token, phone) = 1
)
SELECT voucher_code, resolved_id AS customer_id, token, occurred_at AS issued_at, order_id, created_on AS redeemed_at,
    net AS net_revenue
FROM vouchers
LEFT JOIN current_orders o ON o.customer_id = resolved_id AND coupon_code = voucher_code AND created_on IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY voucher_code, resolved_id ORDER BY created_on, order_id) = 1
