WITH L AS (
    SELECT user_id, sku_id, time, model_id, type, cate, brand FROM action_log_201602
    UNION ALL SELECT user_id, sku_id, time, model_id, type, cate, brand FROM action_log_201603
    UNION ALL SELECT user_id, sku_id, time, model_id, type, cate, brand FROM action_log_201604
)
SELECT DISTINCT user_id, sku_id, 1 AS label FROM L
WHERE type = 4 AND time >= TIMESTAMP '2016-04-11 00:00:00' AND time < TIMESTAMP '2016-04-16 00:00:00'
