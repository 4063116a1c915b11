WITH winners AS (
    SELECT customer_id, topic, label AS won, rule_id, layer, count(*) OVER (PARTITION BY customer_id, topic) AS hits
    FROM rule_verdicts WHERE verdict
    QUALIFY row_number() OVER (PARTITION BY customer_id, topic ORDER BY precedence) = 1
)
SELECT customer_id, topic,
    coalesce(won, if(topic = 'care_level' AND loyalty_points IS NULL, 'UNKNOWN', 'UNMAPPED')) AS label,
    if(layer = 'tenant', coalesce(to_text, 'UNMAPPED'), label) AS label_std, rule_id, layer,
    coalesce(hits, 0)::INT AS hit_count
FROM (SELECT customer_id, loyalty_points, unnest(['customer_type', 'care_level']) AS topic FROM current_customers)
LEFT JOIN winners USING (customer_id, topic)
LEFT JOIN list_entries ON list_name = 'label_std' AND from_text = won
