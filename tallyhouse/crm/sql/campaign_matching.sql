WITH live AS (
    SELECT customer_id, list(campaign ORDER BY priority, campaign) AS met
    FROM campaign_members JOIN campaigns USING (campaign)
    WHERE is_active AND DATE '2026-06-17' BETWEEN coalesce(valid_from, DATE '0001-01-01')
        AND coalesce(valid_to, DATE '9999-12-31')
    GROUP BY ALL
)
SELECT customer_id, coalesce(met, []) AS matches, met[1] AS winner FROM current_customers
LEFT JOIN live USING (customer_id)
