WITH L AS (
    SELECT user_id, sku_id, time, model_id, type, cate, brand FROM action_log_201602
    UNION ALL SELECT user_id, sku_id, time, model_id, type, cate, brand FROM action_log_201603
    UNION ALL SELECT user_id, sku_id, time, model_id, type, cate, brand FROM action_log_201604
)
SELECT CAST(time AS DATE) AS day, type, count(*) AS events, count(DISTINCT user_id) AS users
FROM L GROUP BY 1, 2
