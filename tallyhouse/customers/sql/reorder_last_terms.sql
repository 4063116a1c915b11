WITH shared AS (
    SELECT customer_id, order_id, order_code, created_on, line_pos, is_purchase, quantity, price, discount, amount,
        net, total, total_discount, sum(amount) OVER (PARTITION BY order_id) AS all_lines,
        coalesce(a.base_sku, pack_root_sku, sku) AS base_sku,
        coalesce(a.units, if(pack_root_sku IS NULL, 1, pack_quantity), 1) AS per_item
    FROM order_lines LEFT JOIN catalogue USING (sku) LEFT JOIN sku_aliases a USING (sku)
), latest AS (
    SELECT *, (coalesce(total_discount, 0) * 100)::HUGEINT * (amount * 100)::HUGEINT AS weighed,
        (all_lines * 100)::HUGEINT AS cents,
        if(amount > 0 AND all_lines > 0, sign(weighed) * ((2 * abs(weighed) + cents) // (2 * cents)), 0)::BIGINT * 0.01
            AS borne
    FROM shared WHERE is_purchase AND quantity > 0
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, base_sku ORDER BY created_on DESC, order_id DESC, amount DESC, line_pos
    ) = 1
)
SELECT customer_id, base_sku, action_type, order_id, order_code,
    (amount - borne)::DOUBLE * if(total <> 0, net / total, 1) / nullif(quantity * per_item, 0) AS unit_price,
    if(coalesce(discount, 0) + borne > 0 AND price > 0, (coalesce(discount, 0) + borne) / price / quantity, NULL)
        AS discount_rate
FROM supply_reorder_queue JOIN latest USING (customer_id, base_sku)
