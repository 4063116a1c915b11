-- The clearance queue, but for the holdout flag.
WITH bought AS (
    SELECT sku, customer_id, coalesce(sum(quantity), 0)::BIGINT AS quantity
    FROM order_lines JOIN product_health_classes USING (sku)
    WHERE status = 'completed' AND stock_value > 0 AND (is_dead OR health_class IN ('DOG', 'QUESTION'))
    GROUP BY ALL
)
SELECT sku, customer_id, quantity, if(is_masked, 'marketplace', 'direct') AS route,
    discount_share > 0.3 AS voucher_eligible,
    row_number() OVER (
        PARTITION BY sku
        ORDER BY list_position(['OVERDUE', 'DUE_SOON', 'ON_TRACK'], purchase_signal), lifetime_value DESC, recency_days,
            customer_id
    )::INT AS target_rank
FROM bought JOIN customer_profiles USING (customer_id) JOIN customer_segments USING (customer_id)
WHERE tier NOT IN ('NONBUYER', 'GRAVEYARD') AND customer_type NOT IN ('WHOLESALE', 'CROSSBORDER')
