WITH L AS (
    SELECT user_id, sku_id, time, model_id, type, cate, brand FROM action_log_201602
    UNION ALL SELECT user_id, sku_id, time, model_id, type, cate, brand FROM action_log_201603
    UNION ALL SELECT user_id, sku_id, time, model_id, type, cate, brand FROM action_log_201604
)
SELECT user_id, sku_id, cate, brand,
       coalesce(sum(exp(-(date_diff('microsecond', time, TIMESTAMP '2016-04-16 00:00:00') // 86400000000))) FILTER (WHERE type = 1), 0) AS weight_1,
       coalesce(sum(exp(-(date_diff('microsecond', time, TIMESTAMP '2016-04-16 00:00:00') // 86400000000))) FILTER (WHERE type = 2), 0) AS weight_2,
       coalesce(sum(exp(-(date_diff('microsecond', time, TIMESTAMP '2016-04-16 00:00:00') // 86400000000))) FILTER (WHERE type = 3), 0) AS weight_3,
       coalesce(sum(exp(-(date_diff('microsecond', time, TIMESTAMP '2016-04-16 00:00:00') // 86400000000))) FILTER (WHERE type = 4), 0) AS weight_4,
       coalesce(sum(exp(-(date_diff('microsecond', time, TIMESTAMP '2016-04-16 00:00:00') // 86400000000))) FILTER (WHERE type = 5), 0) AS weight_5,
       coalesce(sum(exp(-(date_diff('microsecond', time, TIMESTAMP '2016-04-16 00:00:00') // 86400000000))) FILTER (WHERE type = 6), 0) AS weight_6
FROM L WHERE time >= TIMESTAMP '2016-04-09 00:00:00' AND time < TIMESTAMP '2016-04-16 00:00:00' AND cate IS NOT NULL AND brand IS NOT NULL
GROUP BY user_id, sku_id, cate, brand
