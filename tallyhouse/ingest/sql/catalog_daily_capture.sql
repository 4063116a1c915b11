WITH run_pages AS (
    SELECT *, doc ->> 'run' AS run_id FROM messages WHERE feed = 'catalog_page' AND run_id IS NOT NULL
), records AS (
    SELECT run_id, msg_id, unnest(doc -> '$.records[*]') AS content,
        generate_subscripts(json_extract(doc, '$.records[*]'), 1) AS place
    FROM run_pages
), winners AS (
    SELECT run_id, content ->> 'id' AS product_id, content FROM records
    WHERE product_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY run_id, product_id ORDER BY try_cast(content ->> 'modified_on' AS TIMESTAMPTZ) DESC, msg_id, place
    ) = 1
), runs AS (
    SELECT run_id, min(received_at) AS captured_at, max(try_cast(doc ->> 'total' AS BIGINT)) AS claimed
    FROM run_pages GROUP BY ALL
)
SELECT run_id, product_id,
    list_sort(list_filter(content ->> '$.variants[*].sku', lambda s: s IS NOT NULL)) AS skus,
    coalesce(list_sum(try_cast(content ->> '$.variants[*].on_hand' AS BIGINT[])), 0)::BIGINT AS on_hand,
    captured_at,
    CASE WHEN claimed > 0 THEN count(*) OVER (PARTITION BY run_id) / claimed END AS coverage,
    coalesce(coverage < 0.98, false) AS is_short
FROM winners JOIN runs USING (run_id)
