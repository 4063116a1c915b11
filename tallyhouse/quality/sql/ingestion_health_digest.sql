WITH runs AS (
    SELECT doc ->> 'asset' AS asset, event_at, entity_id, doc ->> 'status' AS status,
        timezone('Etc/GMT-7', event_at)::DATE AS run_date,
        coalesce(try_cast(doc ->> 'rows_written' AS BIGINT), 0) AS written,
        (doc ->> 'cursor_before') <> (doc ->> 'cursor_after') AS moved
    FROM current_entities WHERE entity_type = 'ingest_run' AND asset IS NOT NULL
), usual AS (
    SELECT asset, median(daily) AS median_rows
    FROM (SELECT asset, run_date, sum(written)::DOUBLE AS daily FROM runs WHERE status = 'success' GROUP BY ALL)
    WHERE run_date BETWEEN DATE '2026-06-10' AND DATE '2026-06-16'
    GROUP BY ALL
), loaders AS (
    SELECT asset,
        (epoch_us(TIMESTAMPTZ '2026-06-18 00:00:00+07') - epoch_us(max(event_at)
            FILTER (status IN ('success', 'skipped'))))
            / 3600e6 AS age_hours,
        coalesce(sum(written) FILTER (status = 'success' AND run_date = DATE '2026-06-17'), 0)::BIGINT AS rows_today,
        list(moved AND written = 0 ORDER BY event_at DESC, entity_id DESC)
            FILTER (status = 'success' AND moved IS NOT NULL)
            AS empties,
        avg((status IS NOT DISTINCT FROM 'success')::INT) AS success_rate,
        last(status ORDER BY event_at, entity_id) AS last_status
    FROM runs GROUP BY ALL
)
SELECT asset, age_hours, rows_today, median_rows,
    (list_position(list_append(coalesce(empties, []), false), false) - 1)::INT AS zero_streak, success_rate,
    CASE
        WHEN age_hours IS NULL THEN 'gray' WHEN age_hours > 12 THEN 'red'
        WHEN 2 * rows_today < median_rows THEN 'yellow'
        WHEN zero_streak >= 3 THEN 'red' WHEN zero_streak = 2 THEN 'yellow' WHEN last_status = 'failed' THEN 'red'
        ELSE 'green'
    END AS light
FROM loaders LEFT JOIN usual USING (asset)
