WITH contacts AS (
    SELECT customer_id,
        last(created_date = DATE '2026-06-17' AND outcome IN ('answered', 'replied', 'met') ORDER BY created_at,
            item_id) AS reached
    FROM crm_items WHERE kind = 'activity' GROUP BY ALL
)
SELECT customer_id, action_type, priority, (multiple * lifetime_value)::DOUBLE / order_count AS value_at_stake,
    coalesce(reached, false) AS recently_reached
FROM daily_actions LEFT JOIN contacts USING (customer_id)
WHERE orders_until > as_of AND action_type IS NOT NULL
