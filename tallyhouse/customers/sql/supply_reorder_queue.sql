WITH regimens AS (
    SELECT regimen.* FROM config_rows QUALIFY config_no = min(config_no) OVER (PARTITION BY regimen.sku)
), based AS (
    SELECT customer_id, order_date, amount, coalesce(a.base_sku, pack_root_sku, sku) AS base_sku,
        quantity * coalesce(a.units, if(pack_root_sku IS NULL, 1, pack_quantity), 1) AS base_units
    FROM order_lines LEFT JOIN catalogue USING (sku) LEFT JOIN sku_aliases a USING (sku)
    WHERE is_purchase AND quantity > 0
        AND customer_id IN (SELECT customer_id FROM current_customers WHERE customer_type = 'RETAIL')
), daily AS (
    SELECT customer_id, base_sku, journey, lead_days, order_date, bool_and(amount IS NOT DISTINCT FROM 0) AS only_gifts,
        floor(sum(base_units) * days_per_unit * buffer + 0.5)::INT AS supply_days
    FROM based JOIN regimens ON sku = base_sku
    GROUP BY customer_id, base_sku, journey, lead_days, order_date, days_per_unit, buffer
), supplies AS (
    SELECT customer_id, base_sku, journey, lead_days, if(bool_and(only_gifts), 'gift_only', 'purchased') AS supply_kind,
        max(order_date) AS last_date,
        list_reduce(
            list({ends: order_date + supply_days, days: supply_days} ORDER BY order_date),
            lambda so_far, bought: {ends: greatest(so_far.ends + bought.days, bought.ends), days: 0}
        ).ends AS depletion_date
    FROM daily GROUP BY ALL
)
SELECT customer_id, base_sku, supply_kind, last_date, depletion_date,
    CASE
        WHEN supply_kind = 'gift_only' THEN if(age BETWEEN 14 AND 45, 'GIFT_TO_PURCHASE', NULL)
        WHEN journey AND age BETWEEN 5 AND 9 THEN 'USAGE_FOLLOWUP'
        WHEN journey AND age BETWEEN 12 AND 16 THEN 'PROGRESS_CHECK'
        WHEN days_left < -7 THEN 'REORDER_OVERDUE' WHEN days_left <= 0 THEN 'REORDER_NUDGE'
        WHEN days_left <= lead_days THEN 'REORDER_PREEMPT'
    END AS action_type
FROM (SELECT *, DATE '2026-06-17' - last_date AS age, depletion_date - DATE '2026-06-17' AS days_left FROM supplies)
