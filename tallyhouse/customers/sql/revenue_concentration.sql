SELECT quintile, count(*) AS customers, sum(lifetime_value) AS total_value, min(lifetime_value) AS min_value,
    max(lifetime_value) AS max_value, total_value::DOUBLE / nullif(sum(total_value) OVER (), 0)::DOUBLE AS value_share
FROM (
    SELECT lifetime_value, ntile(5) OVER (ORDER BY lifetime_value DESC, customer_id)::INT AS quintile
    FROM customer_profiles WHERE order_count > 0
)
GROUP BY quintile
