WITH dated AS (
    SELECT o.*, order_count FROM scoped_orders o JOIN customer_profiles USING (customer_id) WHERE order_date IS NOT NULL
), comebacks AS (
    SELECT * FROM dated WHERE scope_sales
    QUALIFY is_active AND order_date - lag(order_date)
        OVER (PARTITION BY customer_id ORDER BY created_on, order_id) > 30
), counted AS (
    SELECT period_month,
        (SELECT count(*) FROM current_customers
            WHERE date_trunc('month', timezone('Etc/GMT-7', created_on)) = period_month)
            AS acquired,
        (SELECT count(DISTINCT customer_id) FROM dated WHERE scope_retail AND order_month = period_month) AS buyers,
        (SELECT count(DISTINCT customer_id) FROM dated
            WHERE scope_retail AND order_count >= 2 AND order_month = period_month)
            AS repeat_buyers,
        (SELECT count(DISTINCT customer_id) FROM comebacks WHERE order_month = period_month) AS reactivated,
        (SELECT coalesce(sum(net), 0) FROM comebacks WHERE order_month = period_month) AS reactivated_revenue,
        (SELECT count(*) FROM customer_profiles
            WHERE recency_days > 90 AND date_trunc('month', last_date + 90) = period_month)
            AS churned
    FROM (SELECT (DATE '2024-01-01' + to_months(n::INT))::DATE AS period_month FROM range(30) months(n))
)
SELECT *, acquired - churned AS net_growth FROM counted
