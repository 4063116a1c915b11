SELECT customer_id, is_masked, normal_phone AS phone_local,
    if(normal_phone LIKE '0%', '+84' || normal_phone[2:], normal_phone) AS phone_e164, normal_email AS email,
    coalesce(to_text, 'OTHER') AS region,
    coalesce(list_count(addresses), 0)::INT AS address_count, coalesce(list_count(contacts), 0)::INT AS contact_count,
    coalesce(list_count(notes), 0)::INT AS note_count, coalesce(list_count(tags), 0)::INT AS tag_count
FROM current_customers
LEFT JOIN list_entries ON list_name = 'region'
    AND from_text = list_filter(addresses, lambda a: a IS NOT NULL)[1].province
