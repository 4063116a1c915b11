WITH cleaned AS (
    SELECT DISTINCT order_id, trim(replace(unnest(tags), '"', ''), ' ') AS tag FROM current_orders
)
SELECT order_id, tag,
    coalesce((SELECT arg_min(to_text, config_no) FROM list_entries
        WHERE list_name = 'tag_category' AND tag LIKE from_text),
        'uncategorized') AS category,
    count(*) OVER (PARTITION BY tag) AS tag_orders
FROM cleaned WHERE tag IS NOT NULL
