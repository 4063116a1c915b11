SELECT if(is_known, customer_id::VARCHAR, 'Unknown') AS debtor,
    CASE WHEN age <= 7 THEN '0-7' WHEN age <= 14 THEN '8-14' WHEN age <= 30 THEN '15-30' ELSE '31+' END AS age_band,
    count(*) AS order_count, coalesce(sum(net), 0) AS outstanding, max(age)::INT AS oldest_days
FROM (SELECT *, DATE '2026-06-17' - order_date AS age FROM scoped_orders)
WHERE scope_b2b AND is_active AND age IS NOT NULL
    AND coalesce(payment_status, '') NOT IN ('paid', 'refunded', 'pending')
GROUP BY ALL
