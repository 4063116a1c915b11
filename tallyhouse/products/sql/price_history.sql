WITH observations AS (
    SELECT sku, price_list, observed_at, ingest_method, price, price_incl_tax FROM price_entries
    QUALIFY row_number() OVER (
        PARTITION BY sku, price_list, observed_at ORDER BY ingest_method <> 'daily_capture', record_id DESC
    ) = 1
), starts AS (
    SELECT *, max(observed_at) OVER (PARTITION BY sku, price_list) AS last_seen,
        max(observed_at) FILTER (ingest_method = 'daily_capture') OVER () AS last_capture
    FROM observations
    WINDOW w AS (PARTITION BY sku, price_list ORDER BY observed_at)
    QUALIFY row_number() OVER w = 1 OR price IS DISTINCT FROM lag(price) OVER w
        OR price_incl_tax IS DISTINCT FROM lag(price_incl_tax) OVER w
)
SELECT sku, price_list, observed_at AS valid_from,
    coalesce(lead(observed_at) OVER pair, if(last_seen < last_capture, last_seen, NULL)) AS valid_to,
    price, price_incl_tax, lag(price) OVER pair AS previous_price,
    if(previous_price > 0, price::DOUBLE / previous_price::DOUBLE - 1, NULL) AS price_change,
    valid_to IS NULL AS is_current
FROM starts
WINDOW pair AS (PARTITION BY sku, price_list ORDER BY observed_at)
