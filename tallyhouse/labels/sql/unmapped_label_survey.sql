WITH problems AS (
    SELECT topic,
        CASE
            WHEN l.label = 'UNKNOWN' THEN 'unknown' WHEN l.label = 'UNMAPPED' THEN 'unmapped'
            WHEN label_std = 'UNMAPPED' THEN 'no_standard' WHEN is_default THEN 'defaulted'
        END AS problem,
        coalesce(group_code, '(null)') AS group_code, count(*) AS customers, sum(lifetime_value) AS revenue
    FROM rule_labels_first l JOIN customer_profiles USING (customer_id)
    LEFT JOIN (
        SELECT customer_id, topic, first(is_default ORDER BY precedence) AS is_default
        FROM rule_verdicts WHERE verdict GROUP BY ALL
    ) USING (customer_id, topic)
    WHERE problem IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT *, row_number() OVER (PARTITION BY topic ORDER BY revenue DESC, customers DESC, problem, group_code)::INT
    AS survey_rank
FROM problems
