-- The first entry of each sku in every product version.
SELECT * EXCLUDE (entry, place), entry.*
FROM (
    SELECT * EXCLUDE (variants), unnest(variants) AS entry, generate_subscripts(variants, 1) AS place
    FROM product_versions
)
WHERE entry.sku IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY record_id, entry.sku ORDER BY place) = 1
