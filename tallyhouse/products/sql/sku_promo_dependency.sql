SELECT sku,
    coalesce(sum(discount) FILTER (amount IS NOT NULL),
        0)::DOUBLE / nullif(sum(line_net + coalesce(discount, 0)::DOUBLE), 0)
        AS discount_share,
    CASE
        WHEN discount_share > 0.4 + 1e-11 THEN 'PROMO_HEAVY' WHEN discount_share > 0.1 + 1e-11 THEN 'PROMO_LIGHT'
        WHEN discount_share IS NOT NULL THEN 'FULL_PRICE'
    END AS dependency,
    count(*) FILTER (is_active) AS line_count,
    count(*) FILTER (is_active AND amount = 0) / nullif(line_count, 0) AS gift_rate,
    count(*) FILTER (in_basket AND amount = 0) / nullif(count(*) FILTER (in_basket), 0) AS basket_gift_rate
FROM (SELECT *, is_active AND count(*) OVER (PARTITION BY order_id) > 1 AS in_basket FROM order_lines)
WHERE sku IS NOT NULL
GROUP BY sku
