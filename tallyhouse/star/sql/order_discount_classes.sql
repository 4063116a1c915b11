WITH classed AS (
    SELECT order_id, place, d.amount, d.rate,
        coalesce(
            (SELECT arg_min(to_text, config_no) FROM list_entries
                WHERE list_name = 'discount_type' AND lower(d.reason) LIKE from_text),
            CASE WHEN d.rate < 20 THEN 'negotiated_micro' WHEN d.rate < 40 THEN 'negotiated_standard'
                ELSE 'negotiated_deep' END
        ) AS discount_type
    FROM (SELECT order_id, unnest(discounts) AS d, generate_subscripts(discounts, 1) AS place FROM current_orders)
    WHERE d.amount > 0 AND (coalesce(d.reason, '') <> '' OR d.rate IS DISTINCT FROM 100)
)
SELECT order_id, count(*) AS discount_count, sum(amount) AS discount_amount, max(rate) AS max_rate,
    first(discount_type ORDER BY amount DESC, place) AS primary_type
FROM classed GROUP BY ALL
