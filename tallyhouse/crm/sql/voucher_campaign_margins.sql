WITH issuers AS (
    SELECT voucher_code, resolved_id AS customer_id, campaign FROM resolved_optins JOIN campaigns USING (campaign)
    WHERE outcome <> 'review'
    QUALIFY row_number() OVER (PARTITION BY voucher_code, resolved_id ORDER BY occurred_at, token, phone) = 1
)
SELECT campaign, voucher_code, count(*) AS issued, count(order_id) AS redeemed, count(channel_profit) AS costed,
    redeemed / issued AS redeem_rate, coalesce(sum(v.net_revenue), 0) AS revenue, sum(channel_profit) AS margin
FROM voucher_attribution v JOIN issuers USING (voucher_code, customer_id) LEFT JOIN order_profits USING (order_id)
GROUP BY campaign, voucher_code
