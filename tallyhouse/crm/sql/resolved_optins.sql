-- The latest opt-ins with their outcome and the customer they resolve to.
WITH optins AS (
    SELECT token, phone, occurred_at, campaign, coalesce(trim(doc ->> 'chat_uid', ' '), '') <> '' AS has_chat,
        (doc ->> 'is_gift') IS DISTINCT FROM 'true' AS for_self,
        (SELECT min(customer_id) FROM current_customers WHERE customer_code = buyer_code) AS buyer,
        if(contains(phone, '*') OR NOT regexp_matches(phone, '\d'), NULL,
            regexp_replace(regexp_replace(phone, '[^0-9+]', '', 'g'), '^(?:\+84(.*)|84(.{9,}))$', '0\1\2'))
                AS identity_value
    FROM latest_touchpoints WHERE entity_type = 'optin'
), owned AS (
    SELECT optins.*,
        coalesce(owner_id, first_value(if(for_self, buyer, NULL) IGNORE NULLS) OVER (
            PARTITION BY identity_value ORDER BY occurred_at, token,
            phone ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        )) AS holder
    FROM optins LEFT JOIN (SELECT * FROM party_identity_build WHERE identity_type = 'phone') USING (identity_value)
)
SELECT token, phone, occurred_at, campaign,
    unnest(CASE
        WHEN identity_value IS NULL THEN if(has_chat, ('chat_only', buyer), ('skipped', NULL))
        WHEN holder <> buyer THEN ('review', holder)
        WHEN holder = buyer AND for_self THEN ('verified', holder)
        WHEN holder IS NOT NULL THEN ('linked', holder)
        WHEN buyer IS NOT NULL AND for_self THEN ('assigned', buyer)
        ELSE ('review', NULL)
    END::STRUCT(outcome VARCHAR, resolved_id BIGINT))
FROM owned
