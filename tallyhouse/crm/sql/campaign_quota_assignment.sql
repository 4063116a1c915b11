-- Customers are served one by one. `uses` holds a campaign's name once for each of its uses so far.
WITH RECURSIVE queue AS (
    SELECT customer_id, matches, row_number() OVER (ORDER BY created_on, customer_id) AS turn,
        count(*) OVER () // 10 AS quota,
        (SELECT coalesce(list(campaign), []) FROM campaigns WHERE voucher_code IS NOT NULL) AS limited
    FROM campaign_matching JOIN current_customers USING (customer_id)
), scanned AS (
    SELECT DISTINCT entity_id, try_cast(payload AS JSON) ->> 'campaign' AS campaign
    FROM entity_log WHERE entity_type = 'scan'
), served(turn, campaign, uses) AS (
    SELECT 0::BIGINT, NULL::VARCHAR, coalesce(list(campaign), []) FROM scanned
    UNION ALL
    SELECT turn, taken, list_append(uses, taken) FROM (
        SELECT queue.turn, uses, list_filter(matches, lambda wish:
            NOT list_contains(limited, wish) OR len(list_filter(uses, lambda used: used = wish)) < quota)[1] AS taken
        FROM served JOIN queue ON queue.turn = served.turn + 1
    )
)
SELECT customer_id, campaign, if(campaign IS NULL, NULL, list_position(matches, campaign)) AS choice,
    nullif(len(list_filter(uses, lambda used: used = campaign)), 0) AS slot,
    CASE WHEN campaign IS NOT NULL THEN 'assigned' WHEN matches = [] THEN 'no_match' ELSE 'exhausted' END AS outcome
FROM queue JOIN served USING (turn)
