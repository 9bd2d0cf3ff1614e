WITH L AS (
    SELECT user_id, sku_id, time, model_id, type, cate, brand FROM action_log_201602
    UNION ALL SELECT user_id, sku_id, time, model_id, type, cate, brand FROM action_log_201603
    UNION ALL SELECT user_id, sku_id, time, model_id, type, cate, brand FROM action_log_201604
),
n AS (
    SELECT sku_id,
           count(*) FILTER (WHERE type = 1) AS n1, count(*) FILTER (WHERE type = 2) AS n2,
           count(*) FILTER (WHERE type = 3) AS n3, count(*) FILTER (WHERE type = 4) AS n4,
           count(*) FILTER (WHERE type = 5) AS n5, count(*) FILTER (WHERE type = 6) AS n6
    FROM L WHERE time >= TIMESTAMP '2016-02-01 00:00:00' AND time < TIMESTAMP '2016-04-16 00:00:00'
    GROUP BY sku_id
)
SELECT sku_id,
       CASE WHEN n1 > 0 THEN CAST(n4 AS DOUBLE) / n1 WHEN n4 > 0 THEN 1.0 ELSE 0.0 END AS product_action_1_ratio, CASE WHEN n2 > 0 THEN CAST(n4 AS DOUBLE) / n2 WHEN n4 > 0 THEN 1.0 ELSE 0.0 END AS product_action_2_ratio, CASE WHEN n3 > 0 THEN CAST(n4 AS DOUBLE) / n3 WHEN n4 > 0 THEN 1.0 ELSE 0.0 END AS product_action_3_ratio,
       CASE WHEN n5 > 0 THEN CAST(n4 AS DOUBLE) / n5 WHEN n4 > 0 THEN 1.0 ELSE 0.0 END AS product_action_5_ratio, CASE WHEN n6 > 0 THEN CAST(n4 AS DOUBLE) / n6 WHEN n4 > 0 THEN 1.0 ELSE 0.0 END AS product_action_6_ratio,
       round(ln(1 + n4) - ln(1 + n1), 2) + 0.0 AS product_buy_browse_ratio, round(ln(1 + n4) - ln(1 + n2), 2) + 0.0 AS product_buy_addcart_ratio,
       round(ln(1 + n4) - ln(1 + n5), 2) + 0.0 AS product_buy_follow_ratio, round(ln(1 + n4) - ln(1 + n6), 2) + 0.0 AS product_buy_click_ratio,
       round(ln(1 + n3) - ln(1 + n2), 2) + 0.0 AS product_delcart_addcart_ratio
FROM n
