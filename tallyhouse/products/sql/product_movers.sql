WITH per_sku AS (
    SELECT sku, coalesce(sum(line_net) FILTER (order_date >= DATE '2026-05-18'), 0) AS recent_revenue,
        sum(line_net) FILTER (order_date < DATE '2026-05-18') AS prior_revenue,
        round(recent_revenue / prior_revenue - 1, 6) AS growth
    FROM order_lines
    WHERE sku IS NOT NULL AND status IS DISTINCT FROM 'cancelled' AND order_date BETWEEN DATE '2026-04-18'
        AND DATE '2026-06-16'
    GROUP BY sku
    HAVING max(order_date) >= DATE '2026-05-18' AND prior_revenue > 0 AND growth <> 0
)
SELECT if(growth > 0, 'riser', 'faller') AS direction,
    row_number() OVER (PARTITION BY direction ORDER BY abs(growth) DESC, sku)::INT AS mover_rank, *
FROM per_sku
QUALIFY mover_rank <= 10
