WITH export_prices AS (
    SELECT source_file, sheet, row_no, upper(f['Sku'].txt) AS price_sku, f['From'].day AS valid_from,
        f['Price'].num AS export_price, f['Price with VAT'].num AS with_vat
    FROM headed_rows
    WHERE folder = 'export_prices' AND export_price > 0
), priced AS (
    SELECT order_id, quantity, export_price, with_vat
    FROM order_lines LEFT JOIN export_prices ON price_sku = upper(trim(sku, ' ')) AND valid_from <= order_date
    WHERE channel_format = 'CrossBorder' AND status IS DISTINCT FROM 'cancelled'
    QUALIFY row_number() OVER (
        PARTITION BY order_id, line_pos ORDER BY valid_from DESC, source_file DESC, sheet DESC, row_no DESC
    ) = 1
)
SELECT order_id, count(*) AS line_count, count(*) - count(export_price) AS unpriced_lines,
    coalesce(sum(quantity * export_price), 0)::BIGINT AS revenue,
    coalesce(sum(quantity * with_vat), 0)::BIGINT AS revenue_with_vat
FROM priced GROUP BY ALL
