WITH declared AS (
    SELECT topic, label AS label_std FROM rule_verdicts WHERE layer IS DISTINCT FROM 'tenant'
    UNION
    SELECT 'channel_format',
        unnest(['Marketplace', 'Social', 'Web', 'Retail', 'B2B', 'Direct', 'System', 'CrossBorder', 'Other'])
), labelled AS (
    SELECT 'customer' AS entity_type, customer_id AS entity_id, topic, label, label_std FROM rule_labels_first
    UNION ALL
    SELECT 'order', order_id, 'channel_format', channel_format,
        coalesce(label_std, to_text, if(channel_format IS NULL, 'UNKNOWN', 'UNMAPPED'))
    FROM scoped_orders
    LEFT JOIN declared ON topic = 'channel_format' AND label_std = channel_format
    LEFT JOIN list_entries ON list_name = 'label_std' AND from_text = channel_format
)
SELECT labelled.*, d.topic IS NOT NULL AS is_declared
FROM labelled LEFT JOIN declared d ON d.topic = labelled.topic AND d.label_std = labelled.label_std
