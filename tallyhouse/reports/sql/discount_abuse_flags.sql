WITH flagged AS (
    SELECT 'customer' AS flag, customer_id::VARCHAR AS subject, count(*) AS order_count, sum(total_discount) AS discount
    FROM recent_retail_orders WHERE total_discount > 0
    GROUP BY customer_id HAVING sum(total_discount) > 5000000 OR count(DISTINCT coupon_code) > 5
    UNION ALL
    SELECT 'code', coupon_code, count(*), sum(total_discount)
    FROM recent_retail_orders WHERE total_discount > 0
    GROUP BY coupon_code HAVING count(*) > 10 AND count(DISTINCT customer_id) / count(*) < 0.3
    UNION ALL
    SELECT if(count(*) > 10, 'seller_high', 'seller_review'), seller, count(*), sum(total_discount)
    FROM recent_retail_orders WHERE gross > 0 AND total_discount > 0.3 * gross
    GROUP BY seller HAVING count(*) > 5
    UNION ALL
    SELECT 'pair', seller || '|' || customer_id, count(*), sum(total_discount)
    FROM recent_retail_orders
    GROUP BY seller, customer_id HAVING count(*) >= 3 AND sum(gross) > 0 AND sum(total_discount) > 0.2 * sum(gross)
)
SELECT * FROM flagged WHERE subject IS NOT NULL
