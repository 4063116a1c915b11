SELECT ['0-10%', '10-20%', '20-30%', '30%+'][least((1000 * total_discount)::BIGINT // (100 * gross)::BIGINT, 3) + 1]
    AS depth_band,
    count(*) AS order_count, sum(total_discount) AS discount, coalesce(sum(net), 0) AS revenue,
    revenue::DOUBLE / count(*) AS aov
FROM recent_retail_orders
WHERE total_discount > 0 AND gross > 0
GROUP BY depth_band
