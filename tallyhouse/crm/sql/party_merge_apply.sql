WITH RECURSIVE requests AS (
    SELECT item_id, m.customer_id, into_customer_id, row_number() OVER (ORDER BY created_at, item_id) AS place,
        CASE WHEN a.customer_id + b.customer_id IS NULL THEN 'missing'
            WHEN a.customer_id = b.customer_id THEN 'same' END AS refusal
    FROM crm_items m
    LEFT JOIN current_customers a ON a.customer_id = m.customer_id
    LEFT JOIN current_customers b ON b.customer_id = m.into_customer_id
    WHERE kind = 'merge'
), replay AS (
    SELECT 0::BIGINT AS place, NULL::VARCHAR AS outcome, []::BIGINT[] AS absorbed
    UNION ALL
    SELECT r.place,
        coalesce(refusal, if(list_has_any(absorbed, [customer_id, into_customer_id]), 'already_merged', 'applied'))
            AS result,
        if(result = 'applied', list_append(absorbed, customer_id), absorbed)
    FROM replay JOIN requests r ON r.place = replay.place + 1
), decided AS (
    SELECT item_id, customer_id, into_customer_id, outcome FROM requests JOIN replay USING (place)
), chains AS (
    SELECT item_id, into_customer_id AS reached, 0 AS hops FROM decided WHERE outcome = 'applied'
    UNION ALL
    SELECT chains.item_id, into_customer_id, hops + 1
    FROM chains JOIN decided ON customer_id = reached AND outcome = 'applied'
)
SELECT decided.*, final_customer_id
FROM decided
LEFT JOIN (SELECT item_id, arg_max(reached, hops) AS final_customer_id FROM chains GROUP BY ALL) USING (item_id)
