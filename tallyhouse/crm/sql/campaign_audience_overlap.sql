WITH audiences AS (
    SELECT campaign, priority, coalesce(list(customer_id) FILTER (customer_id IS NOT NULL), []) AS members
    FROM campaigns LEFT JOIN campaign_members USING (campaign) GROUP BY ALL
)
SELECT a.campaign AS campaign_a, b.campaign AS campaign_b, len(a.members) AS size_a, len(b.members) AS size_b,
    size_a + size_b - list_unique(a.members || b.members)::BIGINT AS shared,
    if((b.priority, b.campaign) < (a.priority, a.campaign), b.campaign, a.campaign) AS winner
FROM audiences a JOIN audiences b ON a.campaign < b.campaign
