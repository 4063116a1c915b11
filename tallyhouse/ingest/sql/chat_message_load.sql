WITH entries AS (
    SELECT msg_id, unnest(doc -> '$.entry[*]') AS page,
        generate_subscripts(json_extract(doc, '$.entry[*]'), 1) AS entry_no
    FROM messages
    WHERE feed = 'chat_webhook'
), chat_events AS (
    SELECT msg_id, entry_no, page ->> 'id' AS page_id, unnest(page -> '$.messaging[*]') AS e,
        generate_subscripts(json_extract(page, '$.messaging[*]'), 1) AS event_no
    FROM entries
), kept AS (
    SELECT e ->> '$.message.mid' AS message_id, page_id, try_cast(e ->> 'timestamp' AS BIGINT) AS millis,
        (e ->> '$.message.is_echo') = 'true' OR (e ->> '$.sender.id') = page_id AS is_out,
        if(is_out, e ->> '$.recipient.id', e ->> '$.sender.id') AS thread_id,
        coalesce(length(e ->> '$.message.text'), 0)::INT AS text_length
    FROM chat_events
    WHERE message_id <> '' AND millis > 0
    QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY msg_id, entry_no, event_no) = 1
)
SELECT message_id, page_id, thread_id, if(is_out, 'out', 'in') AS direction,
    timezone('UTC', epoch_ms(millis)) AS sent_at,
    text_length, count(*) OVER (PARTITION BY page_id, thread_id) AS thread_messages
FROM kept
