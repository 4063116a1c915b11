WITH opened AS (
    SELECT page_id, thread_id, min(sent_at) AS first_in_at FROM chat_message_load
    WHERE direction = 'in' AND page_id IS NOT NULL AND thread_id IS NOT NULL GROUP BY ALL
), answered AS (
    SELECT o.*, min(sent_at) AS first_reply_at
    FROM opened o
    LEFT JOIN chat_message_load m
        ON m.page_id = o.page_id AND m.thread_id = o.thread_id AND direction = 'out' AND sent_at >= first_in_at
    GROUP BY ALL
)
SELECT *, (epoch_ms(first_reply_at) - epoch_ms(first_in_at)) / 1000 AS response_seconds,
    CASE WHEN first_reply_at IS NULL THEN 'unanswered' WHEN response_seconds < 300 THEN 'in_goal' ELSE 'late' END
        AS outcome
FROM answered
