-- The manual sku aliases.
SELECT sku_alias.* FROM config_rows
WHERE sku_alias.sku IS NOT NULL
QUALIFY config_no = min(config_no) OVER (PARTITION BY sku_alias.sku)
