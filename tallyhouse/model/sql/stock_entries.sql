-- The first entry of each branch in every variant entry.
SELECT * EXCLUDE (entry, place), entry.*
FROM (SELECT *, unnest(stock) AS entry, generate_subscripts(stock, 1) AS place FROM variant_entries)
WHERE entry.branch_code IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY record_id, sku, entry.branch_code ORDER BY place) = 1
