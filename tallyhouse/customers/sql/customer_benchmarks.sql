WITH entered AS (
    SELECT customer_id, first(channel_format ORDER BY created_on, order_id) AS first_format
    FROM scoped_orders WHERE is_purchase GROUP BY ALL
)
SELECT customer_id, value_group,
    percent_rank() OVER (ORDER BY lifetime_value) AS value_rank,
    percent_rank() OVER (ORDER BY (lifetime_value * 100)::HUGEINT * 1000000000000 // greatest(last_date - first_date,
        30))
        AS pace_rank,
    if(count(*) OVER (PARTITION BY value_group) < 30, value_rank,
        percent_rank() OVER (PARTITION BY value_group ORDER BY lifetime_value)) AS group_rank,
    CASE
        WHEN value_rank > 0.95 THEN 'top_5pct' WHEN value_rank > 0.9 THEN 'top_decile'
        WHEN value_rank > 0.75 THEN 'top_quartile' WHEN value_rank > 0.5 THEN 'above_median' ELSE 'below_median'
    END AS rank_band,
    lifetime_value::DOUBLE / median(lifetime_value::DOUBLE) OVER () AS to_median
FROM customer_profiles JOIN entered USING (customer_id)
WHERE customer_type = 'RETAIL' AND order_count >= 2 AND lifetime_value > 0 AND first_format IS DISTINCT FROM 'B2B'
