WITH shares AS (
    SELECT order_id, sku, coalesce(sum(quantity), 0)::BIGINT AS sold_quantity, (100 * sum(amount))::HUGEINT AS own,
        sum(own) OVER (PARTITION BY order_id) AS whole
    FROM order_lines WHERE amount > 0 AND sku IS NOT NULL
    GROUP BY order_id, sku
), refunds AS (
    SELECT return_id, order_id, return_date, (100 * coalesce(total_amount, 0))::HUGEINT AS cents
    FROM current_returns r JOIN named_orders USING (order_code)
    WHERE r.status IS DISTINCT FROM 'cancelled'
)
SELECT return_id, sku, order_id, return_date, sold_quantity,
    ((sign(cents) * ((2 * abs(cents) * own + whole) // (2 * whole)))::BIGINT * 0.01)::DECIMAL(18, 2) AS refund
FROM refunds JOIN shares USING (order_id)
