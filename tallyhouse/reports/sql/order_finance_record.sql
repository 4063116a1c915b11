WITH cost_lists AS (
    SELECT order_id, list(
        {category: category, cost_type: cost_type, amount: round(amount::DECIMAL(32, 6), 2), is_estimated: is_estimated}
        ORDER BY category, cost_type
    ) AS listed_costs
    FROM order_cost_ledger GROUP BY ALL
), goods_lists AS (
    SELECT order_id, list(
        {sku: sku, stock_cost: round(stock_cost::DECIMAL(32, 6), 2), ledger_cost: ledger_cost::BIGINT,
            cost_source: cost_source, is_promo: promo_cost IS NOT NULL}
        ORDER BY promo_cost IS NOT NULL, sku
    ) AS listed_goods
    FROM cogs_reconciliation JOIN named_orders USING (order_code) GROUP BY ALL
), parcel_lists AS (
    SELECT order_id, list(parcel ORDER BY parcel.shipped_on, place) AS parcels
    FROM (SELECT order_id, unnest(shipments) AS parcel, generate_subscripts(shipments, 1) AS place FROM current_orders)
    WHERE parcel IS NOT NULL GROUP BY ALL
)
SELECT order_id, channel_name, channel_profit, loaded_profit, coalesce(listed_costs, []) AS costs,
    coalesce(listed_goods, []) AS sku_costs, coalesce(list_filter(payments, lambda p: p IS NOT NULL), []) AS payments,
    coalesce(parcels, []) AS shipments, r.order_id IS NOT NULL AS is_repriced,
    if(is_repriced, revenue_with_vat::DECIMAL(28, 2), total) AS effective_revenue, unpriced_lines
FROM current_orders JOIN order_channel_assignment USING (order_id) JOIN order_economics USING (order_id)
LEFT JOIN cost_lists USING (order_id) LEFT JOIN goods_lists USING (order_id) LEFT JOIN parcel_lists USING (order_id)
LEFT JOIN crossborder_repricing r USING (order_id)
