WITH L AS (
    SELECT user_id, sku_id, time, model_id, type, cate, brand FROM action_log_201602
    UNION ALL SELECT user_id, sku_id, time, model_id, type, cate, brand FROM action_log_201603
    UNION ALL SELECT user_id, sku_id, time, model_id, type, cate, brand FROM action_log_201604
)
SELECT sku_id, count(*) AS cnt,
       CAST(count(*) FILTER (WHERE type = 1) + 6 * count(*) FILTER (WHERE type = 2) + 10 * count(*) FILTER (WHERE type = 4)
            + 3 * count(*) FILTER (WHERE type = 5) + count(*) FILTER (WHERE type = 6) AS DOUBLE) / 10 AS trend
FROM L WHERE time >= TIMESTAMP '2016-04-09 00:00:00' AND time < TIMESTAMP '2016-04-16 00:00:00'
GROUP BY sku_id
