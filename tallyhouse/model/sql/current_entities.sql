-- One row per entity, from its newest version, with the payload as JSON.
SELECT *, try_cast(payload AS JSON) AS doc FROM entity_log
QUALIFY row_number() OVER (
    PARTITION BY entity_type, entity_id
    ORDER BY try_cast(doc ->> 'modified_on' AS TIMESTAMPTZ) DESC,
        ingest_method <> 'webhook', ingest_method <> 'history_log', loaded_at DESC, record_id DESC
) = 1
