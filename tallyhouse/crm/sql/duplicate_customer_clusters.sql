WITH RECURSIVE spokes AS (
    SELECT customer_id AS a, min(customer_id) OVER (PARTITION BY identity_type, identity_value) AS b
    FROM identity_claims WHERE identity_type <> 'code'
), links AS (
    SELECT a, b FROM spokes UNION SELECT b, a FROM spokes
), reachable AS (
    SELECT customer_id, customer_id AS origin FROM current_customers
    WHERE customer_id NOT IN (SELECT a FROM links WHERE b < a)
    UNION
    SELECT b, origin FROM reachable JOIN links ON a = customer_id WHERE b > origin
)
SELECT customer_id, min(origin) AS cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size
FROM reachable GROUP BY customer_id
