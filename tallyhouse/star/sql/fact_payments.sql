SELECT order_id, payment_pos, order_date, p.pay_method, p.amount,
    CASE p.status WHEN 'paid' THEN 'SUCCESS' WHEN 'voided' THEN 'FAILED' WHEN 'refunded' THEN 'REFUNDED'
        ELSE 'PENDING' END
        AS payment_state
FROM (SELECT *, unnest(payments) AS p, generate_subscripts(payments, 1)::INT AS payment_pos FROM current_orders)
WHERE p IS NOT NULL
