WITH held_identities AS (
    SELECT party_id, count(*) AS n_identities FROM party_identity_build JOIN party_members ON customer_id = owner_id
    GROUP BY ALL
), held_tokens AS (
    SELECT party_id, count(DISTINCT (token_type, token)) AS n_tokens
    FROM customer_search_tokens JOIN party_members USING (customer_id)
    WHERE token_type <> 'name' OR customer_id = party_id GROUP BY ALL
), places AS (
    SELECT party_id, list_sort(list(DISTINCT campaign)) AS names
    FROM party_campaign_members JOIN campaigns USING (campaign) JOIN party_members USING (customer_id)
    WHERE is_active GROUP BY ALL
)
SELECT party_id, count(*) AS members, coalesce(max(n_identities), 0) AS identities,
    coalesce(max(n_tokens), 0) AS tokens, sum(order_count)::BIGINT AS order_count,
    sum(lifetime_value) AS lifetime_value, min(recency_days) AS recency_days, coalesce(max(names), []) AS segments
FROM party_members
LEFT JOIN held_identities USING (party_id) LEFT JOIN held_tokens USING (party_id) LEFT JOIN places USING (party_id)
GROUP BY party_id
