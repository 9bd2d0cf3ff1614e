WITH L AS (
    SELECT user_id, sku_id, time, model_id, type, cate, brand FROM action_log_201602
    UNION ALL SELECT user_id, sku_id, time, model_id, type, cate, brand FROM action_log_201603
    UNION ALL SELECT user_id, sku_id, time, model_id, type, cate, brand FROM action_log_201604
)
SELECT user_id, sku_id,
       count(*) FILTER (WHERE type = 1) AS action_1, count(*) FILTER (WHERE type = 2) AS action_2,
       count(*) FILTER (WHERE type = 3) AS action_3, count(*) FILTER (WHERE type = 4) AS action_4,
       count(*) FILTER (WHERE type = 5) AS action_5, count(*) FILTER (WHERE type = 6) AS action_6
FROM L WHERE time >= TIMESTAMP '2016-04-09 00:00:00' AND time < TIMESTAMP '2016-04-16 00:00:00'
GROUP BY user_id, sku_id
