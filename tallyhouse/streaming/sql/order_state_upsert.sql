SELECT order_id, record_id, total,
    if(status IN ('cancelled', 'completed', 'archived', 'draft'), upper(status), 'OPEN') AS state,
    CASE
        WHEN payment_status = 'partial' THEN 'PARTIALLY_PAID'
        WHEN payment_status IN ('paid', 'refunded', 'pending') THEN upper(payment_status)
        ELSE 'UNPAID'
    END AS payment_state,
    CASE
        WHEN state = 'CANCELLED' THEN 'CANCELLED'
        WHEN fulfillment_status = 'restocked' THEN 'RETURNED'
        WHEN fulfillment_status = 'partial' THEN 'PARTIALLY_FULFILLED'
        WHEN payment_state = 'PAID' AND packed_status = 'packed' AND received_status = 'received' THEN 'COMPLETED'
        WHEN packed_status = 'packed' THEN if(payment_state = 'PAID', 'SHIPPED_PAID', 'SHIPPED_COD')
        ELSE if(payment_state = 'PAID', 'PAID_PROCESSING', 'IN_PROGRESS')
    END AS fulfillment_state
FROM current_orders
