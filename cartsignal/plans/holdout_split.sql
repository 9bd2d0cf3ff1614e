WITH L AS (
    SELECT user_id, sku_id, time, model_id, type, cate, brand FROM action_log_201602
    UNION ALL SELECT user_id, sku_id, time, model_id, type, cate, brand FROM action_log_201603
    UNION ALL SELECT user_id, sku_id, time, model_id, type, cate, brand FROM action_log_201604
),
recent AS (
    SELECT user_id, sku_id, cate,
           row_number() OVER (PARTITION BY user_id, sku_id ORDER BY time DESC, cate DESC, brand DESC) AS rn
    FROM L
    WHERE time >= TIMESTAMP '2016-04-04 00:00:00' AND time < TIMESTAMP '2016-04-11 00:00:00'
      AND cate IS NOT NULL AND brand IS NOT NULL
)
SELECT user_id, sku_id,
       CAST(('0x' || substr(md5(CAST(user_id AS VARCHAR) || ':' || CAST(sku_id AS VARCHAR) || ':0'), 1, 8)) AS BIGINT) % 100 < 20 AS is_holdout
FROM recent WHERE rn = 1 AND cate = 8
