SELECT identity_type, identity_value, first(customer_id ORDER BY created_on, customer_id) AS owner_id,
    count(*) AS claimants
FROM identity_claims GROUP BY ALL
