WITH cancelled AS (
    SELECT min(later.event_at) AS cancelled_at, epoch(min(later.event_at) - min(opening.event_at)) / 3600 AS waited
    FROM order_transitions opening JOIN order_transitions later USING (order_id)
    WHERE opening.transition = 'created' AND later.transition = 'cancelled'
    GROUP BY order_id
)
SELECT date_trunc('month', timezone('Etc/GMT-7', cancelled_at))::DATE AS cancel_month, count(*) AS cancelled_orders,
    count(*) FILTER (waited <= 1) AS within_1h, count(*) FILTER (waited <= 24) AS within_24h,
    count(*) FILTER (waited <= 72) AS within_72h, avg(waited) AS mean_hours
FROM cancelled GROUP BY ALL
