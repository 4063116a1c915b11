SELECT customer_type AS old_label, label_std AS new_label, count(*) AS customers,
    customers / sum(customers) OVER () AS share,
    old_label <> new_label AS is_different, min(customer_id) AS first_customer_id
FROM rule_labels_first JOIN current_customers USING (customer_id)
WHERE topic = 'customer_type'
GROUP BY customer_type, label_std
