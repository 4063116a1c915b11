WITH skus AS (
    SELECT sku FROM catalogue UNION SELECT sku FROM order_lines WHERE sku IS NOT NULL
), booked AS (
    SELECT DISTINCT 'RL-' || product_code[4:] AS sku, product_code FROM current_invoice_lines
    WHERE NOT is_promo AND product_code LIKE 'SK-%'
), aliased AS (
    SELECT s.sku, c.sku IS NOT NULL AS in_catalogue, product_name, category,
        coalesce(b.to_text, if(coalesce(trim(c.brand, ' '), '') = '', 'Unknown', c.brand)) AS brand,
        unnest(CASE
            WHEN a.sku IS NOT NULL THEN {alias_source: 'manual', base_sku: a.base_sku, units: coalesce(a.units, 1)}
            WHEN pack_root_sku IS NOT NULL
                THEN {alias_source: 'pack', base_sku: pack_root_sku, units: coalesce(pack_quantity, 1)}
            WHEN product_code IS NOT NULL THEN {alias_source: 'relisted', base_sku: product_code, units: 1}
            ELSE {alias_source: 'none', base_sku: s.sku, units: 1}
        END)
    FROM skus s
    LEFT JOIN catalogue c ON c.sku = s.sku
    LEFT JOIN sku_aliases a ON a.sku = s.sku
    LEFT JOIN booked ON booked.sku = s.sku
    LEFT JOIN list_entries b ON b.list_name = 'brand' AND b.from_text = lower(c.brand)
)
SELECT *, if(alias_source = 'pack' AND base_sku LIKE 'RL-%', 'SK-' || base_sku[4:], base_sku) AS ledger_code
FROM aliased
