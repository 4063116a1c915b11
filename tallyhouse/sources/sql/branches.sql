-- The configured branches.
SELECT branch.* FROM config_rows
WHERE branch.branch_code IS NOT NULL
QUALIFY config_no = min(config_no) OVER (PARTITION BY branch.branch_code)
