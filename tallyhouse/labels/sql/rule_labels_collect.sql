SELECT customer_id, topic, label, bool_or(verdict) AS is_match,
    first(rule_id ORDER BY precedence) FILTER (verdict) AS rule_id
FROM rule_verdicts WHERE verdict IS NOT false GROUP BY ALL
