SELECT kind, item_id, c.customer_id, staff AS staff_email, i.status, created_date,
    if(kind = 'activity', coalesce(outcome IN ('answered', 'replied', 'met'), false), NULL) AS is_reached
FROM crm_items i LEFT JOIN current_customers c ON c.customer_id = i.customer_id
WHERE kind IN ('activity', 'task', 'tag') OR (kind = 'note' AND coalesce(i.status, '') NOT IN ('private', 'deleted'))
