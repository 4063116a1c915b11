WITH items AS (
    SELECT *, row_number() OVER (PARTITION BY kind, customer_id, tag ORDER BY created_at, item_id) AS tag_place
    FROM crm_items WHERE staff IS NOT NULL
), deeds AS (
    SELECT staff, created_date AS done_on, kind, channel, outcome, duration_s, body FROM items
    WHERE kind IN ('activity', 'task')
        OR (kind = 'tag' AND tag_place = 1 AND customer_id IS NOT NULL AND tag IS NOT NULL)
    UNION ALL BY NAME
    SELECT staff, timezone('Etc/GMT-7', completed_at)::DATE AS done_on, 'completion' AS kind FROM items
    WHERE items.kind = 'task' AND completed_at IS NOT NULL
), weekly AS (
    SELECT staff AS staff_email, date_trunc('week', done_on)::DATE AS week_start,
        count(*) FILTER (kind = 'activity') AS activities,
        count(*) FILTER (kind = 'activity'
            AND outcome IN ('answered', 'replied', 'met', 'callback', 'refused', 'purchased'))
            AS reached,
        count(*) FILTER (kind = 'activity' AND channel = 'call') AS calls,
        count(*) FILTER (kind = 'activity' AND channel = 'call' AND outcome = 'answered'
            AND (duration_s >= 60 OR trim(body, ' ') <> '')) AS conversations,
        count(*) FILTER (kind = 'task') AS tasks_assigned, count(*) FILTER (kind = 'completion') AS tasks_completed,
        count(*) FILTER (kind = 'tag') AS new_tags
    FROM deeds GROUP BY ALL
)
SELECT weekly.*, count(order_id) AS orders_sold, coalesce(sum(net), 0) AS revenue
FROM weekly LEFT JOIN current_orders ON is_active AND seller = staff_email
    AND date_trunc('week', order_date) = week_start
GROUP BY ALL
