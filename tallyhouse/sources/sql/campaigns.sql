-- The configured campaigns.
SELECT unnest(c) FROM (SELECT config_no, campaign AS c FROM config_rows)
WHERE c.campaign IS NOT NULL
QUALIFY config_no = min(config_no) OVER (PARTITION BY c.campaign)
