WITH spent AS (
    SELECT source_code, if(spend_date >= DATE '2026-05-18', 'recent', 'prior') AS period_name,
        sum(amount)::BIGINT AS spend,
        sum(click_count) AS clicks, sum(impressions) AS shown
    FROM marketing_spend_sync
    WHERE source_code IS NOT NULL AND spend_date BETWEEN DATE '2026-04-18' AND DATE '2026-06-16'
    GROUP BY ALL
), earned AS (
    SELECT source_code, if(order_date >= DATE '2026-05-18', 'recent', 'prior') AS period_name, sum(net) AS net,
        sum(gross_profit) AS gross_profit
    FROM order_profits
    WHERE scope_sales AND is_active AND order_date BETWEEN DATE '2026-04-18' AND DATE '2026-06-16'
    GROUP BY ALL
)
SELECT source_code, period_name, spend, coalesce(net, 0) AS revenue, gross_profit,
    revenue::DOUBLE / nullif(spend, 0) AS roas,
    gross_profit / nullif(spend, 0) AS profit_per_spend, clicks / nullif(shown, 0) AS ctr,
    spend / nullif(clicks, 0) AS cpc,
    1000 * spend / nullif(shown, 0) AS cpm
FROM spent LEFT JOIN earned USING (source_code, period_name)
