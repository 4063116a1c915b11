-- Whether each rule that is switched on is true, false or undecided (null) for each customer it can be tried on.
WITH rule_rows AS (
    SELECT label_rule.* FROM config_rows WHERE label_rule IS NOT NULL
), enabled_rows AS (
    SELECT * FROM rule_rows ANTI JOIN (SELECT topic, rule_id FROM rule_rows WHERE NOT enabled) USING (topic, rule_id)
    WHERE label IS NOT NULL
), used_sources AS (
    SELECT customer_id, list(DISTINCT source_code) AS sources
    FROM current_orders WHERE status IS DISTINCT FROM 'cancelled' GROUP BY ALL
), subjects AS (
    SELECT customer_id, topic, layer, rule_id, priority, label, feature, op, operand, operand_to,
        CASE feature
            WHEN 'group_code' THEN group_code WHEN 'email' THEN email WHEN 'status' THEN status
            WHEN 'loyalty_points' THEN loyalty_points::VARCHAR
        END AS txt,
        CASE feature WHEN 'tags' THEN tags WHEN 'sources' THEN coalesce(sources, []) END AS listed
    FROM (SELECT *, unnest(['customer_type', if(loyalty_points IS NULL, NULL, 'care_level')]) AS topic
    FROM current_customers)
    LEFT JOIN used_sources USING (customer_id) JOIN enabled_rows USING (topic)
), tested AS (
    SELECT *,
        CASE if(feature IS NULL, 'always', op)
            WHEN 'always' THEN true
            WHEN 'like' THEN txt LIKE operand
            WHEN 'eq' THEN txt = operand
            WHEN 'in' THEN list_contains(string_split(operand, '|'), txt)
            WHEN 'not_in' THEN NOT list_contains(string_split(operand, '|'), txt)
            WHEN 'between' THEN try_cast(txt AS DOUBLE) >= coalesce(try_cast(operand AS DOUBLE), '-inf')
                AND try_cast(txt AS DOUBLE) < coalesce(try_cast(operand_to AS DOUBLE), 'inf')
            WHEN 'starts_with' THEN starts_with(txt, operand)
            WHEN 'contains' THEN contains(txt, operand)
            WHEN 'regex' THEN regexp_matches(txt, operand)
            WHEN 'has' THEN list_contains(listed, operand)
            WHEN 'is_null' THEN (txt IS NULL AND listed IS NULL) = (operand = 'true')
        END AS passes
    FROM subjects
)
SELECT customer_id, topic, layer, rule_id, min(label) AS label,
    (layer IS DISTINCT FROM 'tenant', min(priority), rule_id, layer) AS precedence,
    count(feature) = 0 AS is_default,
    CASE WHEN NOT bool_and(passes) THEN false WHEN count(passes) = count(*) THEN true END AS verdict
FROM tested
GROUP BY customer_id, topic, layer, rule_id
