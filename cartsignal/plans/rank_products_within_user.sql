WITH L AS (
    SELECT user_id, sku_id, time, model_id, type, cate, brand FROM action_log_201602
    UNION ALL SELECT user_id, sku_id, time, model_id, type, cate, brand FROM action_log_201603
    UNION ALL SELECT user_id, sku_id, time, model_id, type, cate, brand FROM action_log_201604
),
pw AS (
    SELECT user_id, sku_id,
           coalesce(sum(CAST(round(exp(-(date_diff('microsecond', time, TIMESTAMP '2016-04-16 00:00:00') // 86400000000)), 15) AS DECIMAL(18,15))) FILTER (WHERE type = 1), 0) AS w1,
           coalesce(sum(CAST(round(exp(-(date_diff('microsecond', time, TIMESTAMP '2016-04-16 00:00:00') // 86400000000)), 15) AS DECIMAL(18,15))) FILTER (WHERE type = 2), 0) AS w2,
           coalesce(sum(CAST(round(exp(-(date_diff('microsecond', time, TIMESTAMP '2016-04-16 00:00:00') // 86400000000)), 15) AS DECIMAL(18,15))) FILTER (WHERE type = 3), 0) AS w3,
           coalesce(sum(CAST(round(exp(-(date_diff('microsecond', time, TIMESTAMP '2016-04-16 00:00:00') // 86400000000)), 15) AS DECIMAL(18,15))) FILTER (WHERE type = 4), 0) AS w4,
           coalesce(sum(CAST(round(exp(-(date_diff('microsecond', time, TIMESTAMP '2016-04-16 00:00:00') // 86400000000)), 15) AS DECIMAL(18,15))) FILTER (WHERE type = 5), 0) AS w5,
           coalesce(sum(CAST(round(exp(-(date_diff('microsecond', time, TIMESTAMP '2016-04-16 00:00:00') // 86400000000)), 15) AS DECIMAL(18,15))) FILTER (WHERE type = 6), 0) AS w6
    FROM L
    WHERE time >= TIMESTAMP '2016-04-16 00:00:00' - INTERVAL 7 DAY AND time < TIMESTAMP '2016-04-16 00:00:00' AND cate IS NOT NULL AND brand IS NOT NULL
    GROUP BY user_id, sku_id
)
SELECT user_id, sku_id,
       CAST(rank() OVER (PARTITION BY user_id ORDER BY w1 DESC) AS INTEGER) AS sort_1,
       CAST(rank() OVER (PARTITION BY user_id ORDER BY w2 DESC) AS INTEGER) AS sort_2,
       CAST(rank() OVER (PARTITION BY user_id ORDER BY w3 DESC) AS INTEGER) AS sort_3,
       CAST(rank() OVER (PARTITION BY user_id ORDER BY w4 DESC) AS INTEGER) AS sort_4,
       CAST(rank() OVER (PARTITION BY user_id ORDER BY w5 DESC) AS INTEGER) AS sort_5,
       CAST(rank() OVER (PARTITION BY user_id ORDER BY w6 DESC) AS INTEGER) AS sort_6
FROM pw
