WITH hidden AS (
    SELECT customer_id FROM crm_items
    WHERE (kind = 'task' AND status IN ('open', 'doing') AND origin = 'claim')
        OR (kind = 'snooze' AND (status = 'dismissed' OR due_at > TIMESTAMPTZ '2026-06-18 00:00:00+07'))
), items AS (
    SELECT 'task' AS item_kind, item_id AS ref_id, 7 + coalesce(priority, 0) AS urgency, 0 AS worth,
        timezone('Etc/GMT-7', due_at)::DATE AS due,
        CASE WHEN due < DATE '2026-06-17' THEN 0 WHEN due = DATE '2026-06-17' OR urgency >= 9 THEN 1 ELSE 2 END AS band
    FROM crm_items WHERE kind = 'task' AND status IN ('open', 'doing')
    UNION ALL
    SELECT 'action', customer_id, 10 - priority, coalesce(round(value_at_stake), 0), NULL,
        CASE WHEN recently_reached THEN 4 WHEN priority <= 1 THEN 1 WHEN days_pending >= 7 THEN 3 ELSE 2 END
    FROM customer_action_queue ANTI JOIN hidden USING (customer_id)
    LEFT JOIN action_episode_tracking USING (customer_id)
)
SELECT item_kind, ref_id, urgency, band,
    CASE band
        WHEN 0 THEN row_number() OVER (PARTITION BY band ORDER BY due, item_kind, ref_id)
        WHEN 3 THEN row_number() OVER (PARTITION BY band ORDER BY worth DESC, item_kind, ref_id)
        ELSE row_number() OVER (PARTITION BY band ORDER BY urgency DESC, worth DESC, item_kind, ref_id)
    END AS band_rank
FROM items
