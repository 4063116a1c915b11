WITH tokens AS (
    SELECT customer_id, 'name' AS token_type,
        unnest(regexp_extract_all(strip_accents(lower(full_name)), '[\pL\pN]+')) AS token
    FROM current_customers
    UNION SELECT customer_id, 'phone', normal_phone FROM current_customers
    UNION SELECT customer_id, 'email', normal_email FROM current_customers
    UNION SELECT customer_id, 'code', lower(trim(customer_code, ' ')) FROM current_customers
    UNION SELECT customer_id, 'order', lower(trim(order_code, ' ')) FROM scoped_orders WHERE is_known
)
SELECT * FROM tokens WHERE token <> ''
