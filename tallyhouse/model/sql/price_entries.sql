-- The first entry of each price list in every variant entry.
SELECT * EXCLUDE (entry, place), entry.*
FROM (SELECT *, unnest(prices) AS entry, generate_subscripts(prices, 1) AS place FROM variant_entries)
WHERE entry.price_list IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY record_id, sku, entry.price_list ORDER BY place) = 1
