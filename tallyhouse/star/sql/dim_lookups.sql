WITH used AS (
    SELECT dimension, member
    FROM order_state_upsert UNPIVOT (member FOR dimension IN (state, payment_state, fulfillment_state))
    UNION ALL SELECT 'pay_method', pay_method FROM fact_payments
    UNION ALL SELECT 'carrier', carrier FROM fact_shipments
    UNION ALL SELECT 'category', category FROM catalogue
    UNION ALL SELECT 'price_list', unnest([p.price_list FOR p IN prices]) FROM catalogue
)
SELECT dimension, member, count(*) AS uses,
    md5(concat_ws('|', length(dimension), dimension, length(member), member)) AS member_key
FROM used WHERE member IS NOT NULL
GROUP BY dimension, member
