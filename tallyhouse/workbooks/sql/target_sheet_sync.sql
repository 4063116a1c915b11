WITH sheet_targets AS (
    SELECT *, lower(f['Cycle'].txt) AS cycle_type, f['Start'].day AS first_start,
        if(f['Repeat until'].txt IS NULL, first_start, f['Repeat until'].day) AS last_start,
        CASE cycle_type
            WHEN 'daily' THEN INTERVAL 1 DAY WHEN 'weekly' THEN INTERVAL 7 DAY WHEN 'monthly' THEN INTERVAL 1 MONTH
            WHEN 'quarterly' THEN INTERVAL 3 MONTH WHEN 'yearly' THEN INTERVAL 12 MONTH
        END AS stride
    FROM headed_rows
    WHERE folder = 'targets' AND f['Metric'].txt IS NOT NULL AND f['Value'].num > 0
), candidates AS (
    SELECT source_file, sheet, row_no, first_start, last_start, stride,
        unnest(range(last_start - first_start + 1)) AS n,
        cycle_type, lower(f['Metric'].txt) AS metric, coalesce(f['Branch'].txt, 'ALL') AS branch,
        coalesce(f['Staff'].txt, 'ALL') AS staff, coalesce(f['Sku'].txt, 'ALL') AS sku, f['Value'].num AS target_value
    FROM sheet_targets
)
SELECT source_file, sheet, row_no, (first_start + stride * n)::DATE AS cycle_start,
    (first_start + stride * (n + 1))::DATE - 1 AS cycle_end, cycle_type, metric, branch, staff, sku, target_value
FROM candidates
WHERE cycle_start <= last_start
