WITH contacts AS (
    SELECT task_id AS item_id, last(outcome ORDER BY created_at, crm_items.item_id) AS last_outcome
    FROM crm_items WHERE kind = 'activity' GROUP BY task_id
), claimed AS (
    SELECT *, unnest(if(list_count(action_types) > 0, list_distinct(action_types), ['none'])) AS action_type
    FROM crm_items LEFT JOIN contacts USING (item_id)
    WHERE kind = 'task' AND origin = 'claim' AND staff IS NOT NULL
)
SELECT staff AS staff_email, date_trunc('week', created_date)::DATE AS week_start, action_type, count(*) AS tasks,
    count(*) FILTER (status IN ('open', 'doing')) AS pending, count(*) FILTER (status = 'done') AS completed,
    avg(timezone('Etc/GMT-7', completed_at)::DATE - created_date) FILTER (status = 'done') AS mean_days,
    count(*) FILTER (last_outcome IN ('answered', 'replied', 'met', 'callback', 'refused', 'purchased')) AS reached,
    reached / tasks AS reach_rate
FROM claimed GROUP BY 1, 2, 3
