WITH L AS (
    SELECT user_id, sku_id, time, model_id, type, cate, brand FROM action_log_201602
    UNION ALL SELECT user_id, sku_id, time, model_id, type, cate, brand FROM action_log_201603
    UNION ALL SELECT user_id, sku_id, time, model_id, type, cate, brand FROM action_log_201604
)
SELECT user_id, count(*) AS inter_num FROM L WHERE time >= TIMESTAMP '2016-04-09 00:00:00' AND time < TIMESTAMP '2016-04-16 00:00:00' GROUP BY user_id
