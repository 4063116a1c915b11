-- The entries of all named lists.
SELECT config_no, mapping.* FROM config_rows
WHERE mapping.from_text IS NOT NULL
QUALIFY config_no = min(config_no) OVER (PARTITION BY mapping.list_name, mapping.from_text)
