WITH L AS (
    SELECT user_id, sku_id, time, model_id, type, cate, brand FROM action_log_201602
    UNION ALL SELECT user_id, sku_id, time, model_id, type, cate, brand FROM action_log_201603
    UNION ALL SELECT user_id, sku_id, time, model_id, type, cate, brand FROM action_log_201604
)
SELECT *, CAST(time AS DATE) AS day FROM L
WHERE user_id IS NOT NULL AND sku_id IS NOT NULL AND time IS NOT NULL AND type BETWEEN 1 AND 6
  AND time >= TIMESTAMP '2016-02-01 00:00:00' AND time < TIMESTAMP '2016-04-16 00:00:00'
