SELECT i.entity_id AS insight_id, i.doc ->> 'ad' AS ad, try_cast(i.doc ->> 'day' AS DATE) AS insight_date,
    a.doc ->> 'ad_set' AS ad_set, s.doc ->> 'ad_campaign' AS ad_campaign,
    try_cast(i.doc ->> 'spend' AS BIGINT) AS spend,
    try_cast(i.doc ->> 'impressions' AS BIGINT) AS impressions,
    try_cast(i.doc ->> 'clicks' AS BIGINT) AS click_count,
    click_count / nullif(impressions, 0) AS ctr, spend / nullif(click_count, 0) AS cpc,
    1000 * spend / nullif(impressions, 0) AS cpm
FROM current_entities i
LEFT JOIN current_entities a ON a.entity_type = 'ad' AND a.entity_id = (i.doc ->> 'ad')
LEFT JOIN current_entities s ON s.entity_type = 'ad_set' AND s.entity_id = (a.doc ->> 'ad_set')
WHERE i.entity_type = 'ad_insight'
