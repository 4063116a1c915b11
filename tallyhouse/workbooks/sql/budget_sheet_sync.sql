WITH items AS (
    SELECT source_file, sheet, c, c[3].txt AS direction, c[4].txt AS item_type,
        if(item_type = 'recurring', nullif(regexp_extract(c[1].txt, '^\d+'), ''), NULL) AS account,
        if(account IS NULL, c[1].txt, trim(regexp_replace(c[1].txt, '^\d+', ''), ' ')) AS line_name
    FROM typed_sheet_rows
    WHERE folder = 'budget' AND row_no >= 3 AND c[1].txt IS NOT NULL AND item_type IS NOT NULL
), cells AS (
    SELECT source_file, line_name, account, try_cast(headers[column_no - 1] || '-01' AS DATE) AS plan_month, direction,
        item_type, c[column_no].num AS planned
    FROM (SELECT *, unnest(range(9, len(c) + 1, 2)) AS column_no
    FROM items) JOIN sheet_headers USING (source_file, sheet)
    WHERE planned <> 0 AND plan_month IS NOT NULL
), invalid AS (
    SELECT source_file FROM items
    WHERE coalesce(direction, '') NOT IN ('inflow', 'outflow') OR item_type NOT IN ('recurring', 'one_off', 'reserve')
        OR (account IS NOT NULL
            AND account NOT IN (SELECT from_text FROM list_entries WHERE list_name = 'account_name'))
    UNION
    SELECT source_file FROM cells parent JOIN cells child USING (source_file, plan_month, direction)
    WHERE starts_with(child.account, parent.account) AND child.account <> parent.account
), chosen AS (
    SELECT max(source_file) AS source_file FROM typed_sheet_rows ANTI JOIN invalid USING (source_file)
    WHERE folder = 'budget'
)
SELECT line_name, account, plan_month, direction, item_type, planned, 'stored' AS origin FROM budget_rows
WHERE plan_month < DATE '2026-06-01' OR (SELECT source_file FROM chosen) IS NULL
UNION ALL
SELECT * EXCLUDE (source_file), 'sheet' FROM cells JOIN chosen USING (source_file) WHERE plan_month >= DATE '2026-06-01'
