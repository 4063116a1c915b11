-- Every known customer's profile with their party, and the recency of that party in place of their own.
SELECT p.* EXCLUDE (recency_days), coalesce(final_customer_id, p.customer_id) AS party_id,
    min(recency_days) OVER (PARTITION BY coalesce(final_customer_id, p.customer_id)) AS recency_days
FROM customer_profiles p LEFT JOIN party_merge_apply m ON m.customer_id = p.customer_id AND outcome = 'applied'
