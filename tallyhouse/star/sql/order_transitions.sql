WITH snapshots AS (
    SELECT * FROM order_versions
    WHERE ingest_method = 'history_log'
    QUALIFY row_number() OVER (PARTITION BY order_id, event_id ORDER BY event_at, record_id) = 1
), compared AS (
    SELECT *, row_number() OVER w::INT AS snapshot_seq,
        nullif(status, coalesce(lag(status) OVER w, '')) AS new_status,
        nullif(fulfillment_status, coalesce(lag(fulfillment_status) OVER w, '')) AS new_fulfillment,
        nullif(payment_status, coalesce(lag(payment_status) OVER w, '')) AS new_payment,
        (epoch_us(event_at) - epoch_us(lag(event_at) OVER w)) / 86400e6 AS days_since_prev
    FROM snapshots
    WINDOW w AS (PARTITION BY order_id ORDER BY event_at, record_id)
)
SELECT order_id, snapshot_seq, event_at, status,
    CASE
        WHEN snapshot_seq = 1 THEN 'created'
        WHEN new_status IN ('cancelled', 'completed') THEN new_status
        WHEN new_fulfillment = 'shipped' THEN 'shipped'
        WHEN new_payment = 'paid' THEN 'payment_received'
        WHEN coalesce(new_status, new_fulfillment, new_payment) IS NOT NULL THEN 'updated'
    END AS transition,
    days_since_prev
FROM compared
WHERE transition IS NOT NULL
