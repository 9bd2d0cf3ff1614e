WITH L AS (
    SELECT user_id, sku_id, time, model_id, type, cate, brand FROM action_log_201602
    UNION ALL SELECT user_id, sku_id, time, model_id, type, cate, brand FROM action_log_201603
    UNION ALL SELECT user_id, sku_id, time, model_id, type, cate, brand FROM action_log_201604
),
recent AS (
    SELECT user_id, sku_id, cate, brand,
           row_number() OVER (PARTITION BY user_id, sku_id ORDER BY time DESC, cate DESC, brand DESC) AS rn
    FROM L
    WHERE time >= TIMESTAMP '2016-04-16 00:00:00' - INTERVAL 7 DAY AND time < TIMESTAMP '2016-04-16 00:00:00' AND cate IS NOT NULL AND brand IS NOT NULL
)
SELECT user_id, sku_id, cate, brand FROM recent WHERE rn = 1 AND cate = 8
