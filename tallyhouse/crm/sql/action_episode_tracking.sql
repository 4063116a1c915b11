WITH histories AS (
    SELECT customer_id, list(action_type ORDER BY as_of DESC) AS actions FROM daily_actions WHERE orders_until = as_of
    GROUP BY ALL
), episodes AS (
    SELECT customer_id, actions[1] AS action_type,
        (list_position([a IS DISTINCT FROM actions[1] FOR a IN list_append(actions, NULL)], true) - 2)::INT
            AS days_pending
    FROM histories WHERE action_type IS NOT NULL
)
SELECT customer_id, action_type, DATE '2026-06-17' - days_pending AS pending_since, days_pending,
    md5(concat_ws('|', customer_id, action_type, pending_since)) AS episode_id
FROM episodes
