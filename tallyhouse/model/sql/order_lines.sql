-- One row per line of a current order, with the order's columns.
SELECT * EXCLUDE (item), item.*,
    CASE WHEN total <> 0 THEN item.amount::DOUBLE * net::DOUBLE / total::DOUBLE ELSE item.amount::DOUBLE END AS line_net
FROM (
    SELECT * EXCLUDE (line_items), unnest(line_items) AS item, generate_subscripts(line_items, 1)::INT AS line_pos
    FROM scoped_orders
)
WHERE item IS NOT NULL
