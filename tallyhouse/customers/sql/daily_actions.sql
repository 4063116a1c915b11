-- Each retail buyer's action, or null, on each of the last 14 days from the orders up to it, and today from all orders.
WITH views AS (
    SELECT DATE '2026-06-04' + n::INT AS as_of, as_of AS orders_until FROM range(14) days(n)
    UNION ALL SELECT DATE '2026-06-17', DATE '9999-12-31'
), histories AS (
    SELECT as_of, orders_until, customer_id, count(*) FILTER (is_purchase) AS order_count,
        coalesce(sum(total) FILTER (is_purchase), 0) AS lifetime_value,
        list_sort(list(DISTINCT order_date) FILTER (is_purchase)) AS dates,
        count(*) FILTER (status = 'cancelled') / count(*) FILTER (status IS DISTINCT FROM 'draft') AS cancel_rate
    FROM current_orders JOIN views ON coalesce(order_date, DATE '0001-01-01') <= orders_until
    WHERE customer_id IN (SELECT customer_id FROM current_customers WHERE customer_type = 'RETAIL')
    GROUP BY ALL
), buyers AS (
    SELECT *, as_of - dates[-1] AS recency, floor((dates[-1] - dates[1]) / nullif(len(dates) - 1, 0) + 0.5)::INT AS gap,
        lifetime_value >= 5000000 OR order_count >= 20 OR 'vip' IN crm_tags AS valuable
    FROM histories
    LEFT JOIN (SELECT customer_id, list(tag) AS crm_tags FROM crm_items WHERE kind = 'tag'
    GROUP BY ALL) USING (customer_id)
    WHERE order_count > 0
)
SELECT as_of, orders_until, customer_id, order_count, lifetime_value,
    unnest(CASE
        WHEN valuable AND recency BETWEEN 31 AND 90 THEN ('CALL_NOW', 1, 2)
        WHEN valuable AND recency >= 1.5 * gap THEN ('REORDER_NUDGE', 3, 1)
        WHEN valuable AND recency >= 0.8 * gap THEN ('REORDER_PREEMPT', 4, 1)
        WHEN valuable AND recency > 90 THEN ('WIN_BACK', 5, 3)
        WHEN 'risk' IN crm_tags THEN ('MANUAL_RISK_REVIEW', 2, order_count)
        WHEN order_count = 1 AND recency BETWEEN 15 AND 45 THEN ('SECOND_ORDER', 6, 1)
        WHEN cancel_rate > 0.5 AND order_count >= 3 THEN ('HIGH_CANCEL_RISK', 7, NULL)
    END::STRUCT(action_type VARCHAR, priority INT, multiple BIGINT))
FROM buyers
