-- The configured order sources.
SELECT config_no, order_source.* FROM config_rows
WHERE order_source.source_code IS NOT NULL
QUALIFY config_no = min(config_no) OVER (PARTITION BY order_source.source_code)
