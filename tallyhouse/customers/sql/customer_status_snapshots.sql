SELECT customer_id, month_end, if(last_date > month_end, NULL, month_end - last_date)::INT AS idle_days,
    CASE WHEN idle_days > 90 THEN 'CHURNED' WHEN idle_days > 30 THEN 'AT_RISK' ELSE 'ACTIVE' END AS status,
    date_trunc('month', first_date) = date_trunc('month', month_end) AS is_new,
    CASE
        WHEN idle_days >= 1.5 * gap_days THEN 'OVERDUE' WHEN idle_days >= 0.8 * gap_days THEN 'DUE_SOON'
        WHEN idle_days < 0.8 * gap_days THEN 'ON_TRACK'
    END AS purchase_signal
FROM customer_profiles JOIN closed_month_ends ON first_date <= month_end
