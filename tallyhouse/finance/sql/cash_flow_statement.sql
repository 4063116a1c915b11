SELECT period_month, cash_line, is_internal, sum(if(direction = 'inflow', amount, 0))::BIGINT AS inflow,
    sum(if(direction = 'outflow', amount, 0))::BIGINT AS outflow, inflow - outflow AS net_flow, count(*) AS line_count
FROM cash_flows
GROUP BY period_month, cash_line, is_internal
