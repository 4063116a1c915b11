WITH firsts AS (
    SELECT customer_id, first(source_code ORDER BY created_on, order_id) AS first_source
    FROM current_orders WHERE is_purchase GROUP BY ALL
), formats AS (
    SELECT customer_id, channel_format FROM order_lines WHERE scope_sales GROUP BY customer_id, channel_format
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(DISTINCT order_id) DESC, channel_format) = 1
), brand_totals AS (
    SELECT customer_id, lower(trim(brand, ' ')) AS folded_brand, sum(line_net) AS spent
    FROM order_lines JOIN catalogue USING (sku)
    WHERE folded_brand <> ''
    GROUP BY ALL
), brands AS (
    SELECT customer_id, folded_brand FROM brand_totals
    WINDOW w AS (PARTITION BY customer_id)
    QUALIFY row_number() OVER (w ORDER BY spent DESC, folded_brand) = 1
        AND sum(spent) OVER w > 1e-6 AND spent / sum(spent) OVER w > 0.6 + 1e-11
), paying AS (
    SELECT customer_id, count(DISTINCT order_id) FILTER (pay_method = 'cod') > 0.7 * count(DISTINCT order_id) AS is_cod
    FROM fact_payments JOIN current_orders USING (order_id) GROUP BY ALL
)
SELECT customer_id, first_source, coalesce(channel_format, 'Other') AS top_format,
    coalesce(folded_brand, 'multi') AS top_brand, if(is_cod, 'COD', 'PREPAID') AS pay_habit
FROM firsts LEFT JOIN formats USING (customer_id) LEFT JOIN brands USING (customer_id)
LEFT JOIN paying USING (customer_id)
