SELECT return_id, order_code, order_id, source_code, order_date, return_date, r.status, reason, total_amount,
    (return_date - order_date)::INT AS days_to_return
FROM current_returns r LEFT JOIN named_orders USING (order_code)
