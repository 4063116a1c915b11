WITH priced AS (
    SELECT *, (discount * 100)::HUGEINT AS discount_cents, (price * 100)::HUGEINT * quantity AS list_cents
    FROM order_lines
)
SELECT order_id, line_pos, sku, quantity, order_date, line_net AS net_revenue, amount = 0 AS is_gift,
    CASE WHEN discount > 0 AND price > 0 AND quantity > 0
        THEN ((20000 * discount_cents + list_cents) // (2 * list_cents))::BIGINT * 0.0001
    END::DECIMAL(18, 4) AS discount_rate
FROM priced
