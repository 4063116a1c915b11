WITH consents AS (
    SELECT customer_id, last(status ORDER BY updated_at, record_id) AS consent FROM crm_items WHERE kind = 'consent'
    GROUP BY ALL
), funnel AS (
    SELECT campaign, m.customer_id, consent IS DISTINCT FROM 'denied' AS is_target, order_id, net
    FROM campaigns c
    LEFT JOIN campaign_members m USING (campaign)
    LEFT JOIN consents ON consents.customer_id = m.customer_id
    LEFT JOIN current_orders o ON o.customer_id = m.customer_id AND is_purchase
        AND order_date >= coalesce(valid_from, DATE '2026-06-17')
    WHERE c.is_active
    QUALIFY row_number() OVER (PARTITION BY campaign, m.customer_id ORDER BY created_on, order_id) = 1
)
SELECT campaign, count(customer_id) AS members, count(customer_id) FILTER (is_target) AS targets,
    count(order_id) FILTER (is_target) AS converted, coalesce(sum(net) FILTER (is_target), 0) AS revenue,
    converted / nullif(targets, 0) AS conversion_rate
FROM funnel GROUP BY campaign
