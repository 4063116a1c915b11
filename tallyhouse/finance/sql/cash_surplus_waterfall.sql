WITH RECURSIVE steps AS (
    SELECT period_month, row_number() OVER (PARTITION BY period_month ORDER BY priority, config_no)::INT AS step, fund,
        rule_type,
        greatest(balance, 0)::DOUBLE AS cash,
        CASE rule_type WHEN 'pct_remaining' THEN coalesce(amount, 0) / 100 WHEN 'remainder' THEN 1 END AS fraction,
        CASE
            WHEN rule_type IN ('fill_to_target', 'fixed') THEN coalesce(amount, 0)
            WHEN rule_type = 'from_plan' THEN (
                SELECT coalesce(sum(planned), 0) FROM budget_rows
                WHERE plan_month = period_month AND direction = 'outflow' AND line_name = fund
            )
            ELSE 0
        END::DOUBLE AS cap
    FROM closing_cash
    JOIN (SELECT config_no, cash_policy.* FROM config_rows WHERE cash_policy IS NOT NULL)
        ON period_month BETWEEN coalesce(valid_from, period_month) AND coalesce(valid_to, period_month)
), served AS (
    SELECT period_month, 0 AS step, NULL::VARCHAR AS fund, 0::DOUBLE AS allocated_amount,
        0::DOUBLE AS sequential_amount,
        cash AS unclaimed, cash AS unspent
    FROM steps WHERE step = 1
    UNION ALL
    SELECT s.period_month, s.step, s.fund,
        coalesce(greatest(unclaimed, 0) * fraction, least(greatest(unclaimed, 0), cap)),
        coalesce(unspent * fraction, least(unspent, cap)) AS taken,
        unclaimed - CASE rule_type
            WHEN 'fixed' THEN least(cap, cash) WHEN 'pct_remaining' THEN cash * fraction WHEN 'from_plan' THEN cap
            ELSE 0
        END,
        unspent - taken
    FROM served JOIN steps s ON s.period_month = served.period_month AND s.step = served.step + 1
)
SELECT period_month, step, fund, allocated_amount, sequential_amount FROM served WHERE step > 0
