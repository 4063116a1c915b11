WITH gaps AS (
    SELECT customer_id, order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS gap
    FROM (SELECT DISTINCT customer_id, order_date FROM current_orders WHERE is_purchase)
), rhythm AS (
    SELECT customer_id, floor(avg(gap) + 0.5)::INT AS gap_days FROM gaps GROUP BY ALL
), cancels AS (
    SELECT customer_id, avg((status IS NOT DISTINCT FROM 'cancelled')::INT) AS cancel_rate
    FROM current_orders WHERE status IS DISTINCT FROM 'draft' GROUP BY ALL
), bought AS (
    SELECT customer_id, min(order_date) AS first_date, max(order_date) AS last_date,
        (DATE '2026-06-17' - max(order_date))::INT AS recency_days, count(*) AS order_count,
        coalesce(sum(total), 0) AS lifetime_value, count(*) FILTER (total_discount > 0) / count(*) AS discount_share
    FROM current_orders WHERE is_purchase GROUP BY ALL
)
SELECT *, last_date + gap_days AS next_date,
    CASE
        WHEN recency_days >= 1.5 * gap_days THEN 'OVERDUE'
        WHEN recency_days >= 0.8 * gap_days THEN 'DUE_SOON'
        WHEN gap_days IS NOT NULL THEN 'ON_TRACK'
    END AS purchase_signal
FROM bought JOIN cancels USING (customer_id) JOIN rhythm USING (customer_id)
