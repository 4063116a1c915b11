WITH staff AS (
    SELECT email, bool_or(sells) AS is_seller, NOT bool_and(sells) AS uses_crm, max(order_date) AS last_sold_on
    FROM (
        SELECT seller AS email, true AS sells, order_date FROM current_orders
        UNION ALL SELECT lower(trim(staff_email, ' ')), false, NULL FROM crm_records
    )
    WHERE email <> ''
    GROUP BY ALL
)
SELECT md5(length(email) || '|' || email) AS staff_key, email AS staff_email, is_seller, uses_crm, last_sold_on,
    (SELECT last(team ORDER BY valid_from, source_file, sheet, row_no) FROM membership_rows
        WHERE problems = [] AND subject = email
            AND DATE '2026-06-17' BETWEEN valid_from AND coalesce(valid_to, DATE '9999-12-31')) AS team
FROM staff
UNION ALL SELECT md5('Unknown'), 'Unknown', NULL, NULL, NULL, NULL
