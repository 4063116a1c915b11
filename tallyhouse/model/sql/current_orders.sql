-- One row per order, from its newest version. Etc/GMT-7 is the shop's zone, UTC+7.
SELECT *,
    timezone('Etc/GMT-7', created_on)::DATE AS order_date,
    date_trunc('month', order_date)::DATE AS order_month,
    (total + total_discount)::DECIMAL(18, 2) AS gross,
    (total - coalesce(total_tax, 0))::DECIMAL(18, 2) AS net,
    coalesce(status, '') NOT IN ('cancelled', 'draft') AS is_active,
    is_active AND created_on IS NOT NULL AND customer_id IS NOT NULL AS is_purchase,
    nullif(lower(trim(seller_email, ' ')), '') AS seller
FROM order_versions
QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY modified_on DESC, ingest_method <> 'webhook', ingest_method <> 'history_log', loaded_at DESC,
        record_id DESC
) = 1
