-- Every current order with the team that its seller was in on its date.
SELECT order_id, coalesce(m.team, 'Unknown') AS team
FROM current_orders
LEFT JOIN membership_rows m ON m.problems = [] AND m.subject = seller
    AND order_date BETWEEN valid_from AND coalesce(valid_to, DATE '9999-12-31')
QUALIFY row_number() OVER (
    PARTITION BY order_id ORDER BY valid_from DESC, source_file DESC, sheet DESC, row_no DESC
) = 1
