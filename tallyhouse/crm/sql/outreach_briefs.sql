WITH earned AS (
    SELECT customer_id, avg(channel_profit / nullif(net, 0)::DOUBLE) AS mean_margin,
        first(channel_format ORDER BY created_on, order_id) FILTER (is_purchase) AS first_format
    FROM order_profits WHERE is_active GROUP BY ALL
), written AS (
    SELECT customer_id, list({kind: kind, item_id: item_id, note_date: created_date, body: trim(body, ' ')}
        ORDER BY created_date DESC, kind DESC, created_at DESC, item_id DESC)[:5] AS latest
    FROM crm_items
    WHERE body IS NOT NULL AND (kind = 'activity' OR kind = 'note' AND status IS DISTINCT FROM 'deleted')
    GROUP BY ALL
)
SELECT customer_id, value_group, purchase_signal, recency_days, top_sku, mean_margin,
    coalesce(latest, []) AS recent_notes
FROM customer_profiles JOIN customer_sku_affinity USING (customer_id) JOIN customer_economics USING (customer_id)
JOIN earned USING (customer_id) LEFT JOIN written USING (customer_id)
WHERE customer_type = 'RETAIL' AND NOT is_masked AND order_count >= 2 AND recency_days <= 270
    AND first_format IS DISTINCT FROM 'B2B' AND NOT is_negative AND mean_margin > 1e-10
    AND (value_group IN ('VIP', 'GOLD') OR purchase_signal IN ('DUE_SOON', 'OVERDUE'))
