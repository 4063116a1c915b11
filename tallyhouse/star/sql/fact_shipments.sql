SELECT order_id, shipment_pos, s.tracking_code, s.carrier,
    CASE s.status
        WHEN 'received' THEN 'DELIVERED' WHEN 'fulfilled' THEN 'SHIPPING' WHEN 'packed' THEN 'PACKED'
        WHEN 'cancelled' THEN 'CANCELLED' WHEN 'error' THEN 'FAILED' ELSE 'PENDING'
    END AS shipment_state,
    s.shipped_on AS shipped_at, (timezone('Etc/GMT-7', s.shipped_on)::DATE - order_date)::INT AS days_to_ship
FROM (SELECT *, unnest(shipments) AS s, generate_subscripts(shipments, 1)::INT AS shipment_pos FROM current_orders)
WHERE s IS NOT NULL
