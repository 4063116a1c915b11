-- The configured budget.
SELECT budget.* FROM config_rows WHERE budget IS NOT NULL
