SELECT customer_id, value_group,
    CASE
        WHEN recency_days <= 30 THEN 'Active' WHEN recency_days <= 90 THEN 'At Risk'
        WHEN recency_days > 90 THEN 'Churned'
        ELSE 'New/Unknown'
    END AS customer_status,
    CASE
        WHEN order_count IN (1, 2) AND last_date - first_date <= 30 THEN 'NEW'
        WHEN recency_days <= 90 THEN 'ACTIVE' WHEN recency_days <= 180 THEN 'AT_RISK' ELSE 'CHURNED'
    END AS lifecycle,
    CASE
        WHEN order_count = 0 THEN 'NONBUYER'
        WHEN is_masked THEN if(order_count >= 2, 'MASKED_REPEAT', 'GRAVEYARD')
        WHEN recency_days <= 90 THEN if(order_count >= 2, 'LIVE_CORE', 'SECOND_ORDER')
        WHEN order_count >= 2
            OR value_group <> 'BRONZE' THEN if(recency_days <= 365, 'DORMANT_VALUABLE', 'LAPSED_VALUABLE')
        ELSE 'GRAVEYARD'
    END AS tier
FROM customer_profiles
