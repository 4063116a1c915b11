WITH both_kinds AS (
    SELECT * FROM target_sheet_sync UNION ALL BY NAME SELECT * FROM scoped_targets
), begun AS (
    SELECT source_file, sheet, row_no, target_id, cycle_start, cycle_end, cycle_type,
        lower(trim(metric, ' ')) AS metric,
        coalesce(nullif(trim(branch, ' '), ''), 'ALL') AS branch,
        coalesce(nullif(trim(staff, ' '), ''), 'ALL') AS staff, coalesce(nullif(trim(sku, ' '), ''), 'ALL') AS sku,
        coalesce(nullif(trim(team, ' '), ''), 'ALL') AS team,
        coalesce(nullif(trim(channel, ' '), ''), 'ALL') AS channel, target_value
    FROM both_kinds WHERE cycle_start <= DATE '2026-06-17'
), per_sku AS (
    SELECT order_id, sku, sum(amount + coalesce(discount, 0)) AS gmv, sum(line_net) AS earned
    FROM order_lines WHERE sku <> 'ALL' GROUP BY ALL
), figures AS (
    SELECT order_id, 'ALL' AS sold_sku, gross::DOUBLE AS gmv, net::DOUBLE AS earned, gross_profit FROM order_profits
    UNION ALL
    SELECT order_id, sku, gmv, earned, earned - coalesce(stock_cost, ledger_cost)
    FROM per_sku LEFT JOIN named_orders USING (order_id) LEFT JOIN cogs_reconciliation USING (order_code, sku)
), sold AS (
    SELECT figures.*, order_date, branch_code, seller, team AS sold_by, upper(channel_name) AS sold_on
    FROM figures JOIN scoped_orders USING (order_id) JOIN order_teams USING (order_id)
    JOIN order_channel_assignment USING (order_id)
    WHERE scope_sales AND is_active AND order_date <= DATE '2026-06-17'
), achieved AS (
    SELECT t.*, coalesce(sum(gmv), 0) AS gmv, coalesce(sum(earned), 0) AS earned, count(order_id) AS placed,
        sum(gross_profit) AS gained, count(gross_profit) AS costed
    FROM begun t
    LEFT JOIN sold ON sold_sku = sku AND order_date BETWEEN cycle_start AND cycle_end
        AND branch IN ('ALL', branch_code) AND lower(staff) IN ('all', seller)
        AND upper(team) IN ('ALL', sold_by) AND upper(channel) IN ('ALL', sold_on)
    GROUP BY ALL
)
SELECT * EXCLUDE (gmv, earned, placed, gained, costed),
    CASE metric
        WHEN 'gmv' THEN gmv WHEN 'orders' THEN placed WHEN 'net_revenue' THEN earned
        WHEN 'profit' THEN if(placed = 0, 0, gained)
    END AS actual,
    actual / nullif(target_value, 0) AS attainment, if(metric = 'profit', placed - costed, NULL) AS uncosted_orders
FROM achieved
