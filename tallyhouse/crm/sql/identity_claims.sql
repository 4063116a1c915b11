-- Every phone, email and code on a current customer record.
SELECT * FROM (
    SELECT customer_id, created_on, unnest(['phone', 'email', 'code']) AS identity_type,
        unnest([normal_phone, normal_email, if(trim(customer_code, ' ') = '', NULL, customer_code)]) AS identity_value
    FROM current_customers
)
WHERE identity_value IS NOT NULL
