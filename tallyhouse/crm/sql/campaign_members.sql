-- Every configured campaign with each known customer who meets its targeting.
WITH attributes AS (
    SELECT customer_id, unnest(['customer_type', 'group_code', 'order_count', 'lifetime_value', 'recency_days'])
        AS attribute,
        unnest([customer_type, group_code, order_count::VARCHAR, lifetime_value::VARCHAR, recency_days::VARCHAR])
            AS held
    FROM customer_profiles
), targeting_rules AS (
    SELECT campaign, attribute, json_extract(targeting, attribute) AS wanted
    FROM (SELECT *, unnest(json_keys(targeting)) AS attribute FROM campaigns)
), excluded AS (
    SELECT campaign, customer_id
    FROM (SELECT *, try_cast(held AS DOUBLE) AS figure FROM attributes) JOIN targeting_rules USING (attribute)
    WHERE NOT coalesce(CASE
        WHEN json_exists(wanted, 'not_in') THEN held IS NULL OR NOT list_contains(wanted ->> '$.not_in[*]', held)
        WHEN json_type(wanted) = 'ARRAY' THEN list_contains(wanted ->> '$[*]', held)
        WHEN json_type(wanted) = 'OBJECT'
            THEN figure >= coalesce(wanted ->> 'gte', '-inf')::DOUBLE
                AND figure > coalesce(wanted ->> 'gt', '-inf')::DOUBLE
            AND figure <= coalesce(wanted ->> 'lte', 'inf')::DOUBLE
                AND figure < coalesce(wanted ->> 'lt', 'inf')::DOUBLE
        ELSE held = (wanted ->> '$') OR figure = try_cast(wanted ->> '$' AS DOUBLE)
    END, false)
)
SELECT unnest((SELECT list(campaign) FROM campaigns)) AS campaign, customer_id FROM current_customers
EXCEPT
SELECT campaign, customer_id FROM excluded
