WITH sightings AS (
    SELECT order_id, modified_on, unnest(shipments) AS s FROM order_versions
), delivered AS (
    SELECT order_id, shipment_pos, tracking_code, carrier, shipped_at AS shipped_on,
        (SELECT min(modified_on) FROM sightings v WHERE v.order_id = f.order_id AND s.status = 'received'
            AND s.tracking_code IS NOT DISTINCT FROM f.tracking_code) AS delivered_at
    FROM fact_shipments f WHERE shipment_state = 'DELIVERED'
)
SELECT *,
    (timezone('Etc/GMT-7', delivered_at)::DATE - timezone('Etc/GMT-7', shipped_on)::DATE)::INT AS days_to_deliver,
    (floor(epoch(delivered_at) / 3600) - floor(epoch(shipped_on) / 3600))::BIGINT AS hours_to_deliver
FROM delivered
