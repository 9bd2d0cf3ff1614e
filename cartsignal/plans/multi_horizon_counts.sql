WITH L AS (
    SELECT user_id, sku_id, time, model_id, type, cate, brand FROM action_log_201602
    UNION ALL SELECT user_id, sku_id, time, model_id, type, cate, brand FROM action_log_201603
    UNION ALL SELECT user_id, sku_id, time, model_id, type, cate, brand FROM action_log_201604
)
SELECT user_id, sku_id,
       count(*) FILTER (WHERE type = 1 AND time >= TIMESTAMP '2016-04-16 00:00:00' - INTERVAL 1 DAY) AS action_1d_1,
       count(*) FILTER (WHERE type = 2 AND time >= TIMESTAMP '2016-04-16 00:00:00' - INTERVAL 1 DAY) AS action_1d_2,
       count(*) FILTER (WHERE type = 3 AND time >= TIMESTAMP '2016-04-16 00:00:00' - INTERVAL 1 DAY) AS action_1d_3,
       count(*) FILTER (WHERE type = 4 AND time >= TIMESTAMP '2016-04-16 00:00:00' - INTERVAL 1 DAY) AS action_1d_4,
       count(*) FILTER (WHERE type = 5 AND time >= TIMESTAMP '2016-04-16 00:00:00' - INTERVAL 1 DAY) AS action_1d_5,
       count(*) FILTER (WHERE type = 6 AND time >= TIMESTAMP '2016-04-16 00:00:00' - INTERVAL 1 DAY) AS action_1d_6,
       count(*) FILTER (WHERE type = 1 AND time >= TIMESTAMP '2016-04-16 00:00:00' - INTERVAL 2 DAY) AS action_2d_1,
       count(*) FILTER (WHERE type = 2 AND time >= TIMESTAMP '2016-04-16 00:00:00' - INTERVAL 2 DAY) AS action_2d_2,
       count(*) FILTER (WHERE type = 3 AND time >= TIMESTAMP '2016-04-16 00:00:00' - INTERVAL 2 DAY) AS action_2d_3,
       count(*) FILTER (WHERE type = 4 AND time >= TIMESTAMP '2016-04-16 00:00:00' - INTERVAL 2 DAY) AS action_2d_4,
       count(*) FILTER (WHERE type = 5 AND time >= TIMESTAMP '2016-04-16 00:00:00' - INTERVAL 2 DAY) AS action_2d_5,
       count(*) FILTER (WHERE type = 6 AND time >= TIMESTAMP '2016-04-16 00:00:00' - INTERVAL 2 DAY) AS action_2d_6,
       count(*) FILTER (WHERE type = 1 AND time >= TIMESTAMP '2016-04-16 00:00:00' - INTERVAL 3 DAY) AS action_3d_1,
       count(*) FILTER (WHERE type = 2 AND time >= TIMESTAMP '2016-04-16 00:00:00' - INTERVAL 3 DAY) AS action_3d_2,
       count(*) FILTER (WHERE type = 3 AND time >= TIMESTAMP '2016-04-16 00:00:00' - INTERVAL 3 DAY) AS action_3d_3,
       count(*) FILTER (WHERE type = 4 AND time >= TIMESTAMP '2016-04-16 00:00:00' - INTERVAL 3 DAY) AS action_3d_4,
       count(*) FILTER (WHERE type = 5 AND time >= TIMESTAMP '2016-04-16 00:00:00' - INTERVAL 3 DAY) AS action_3d_5,
       count(*) FILTER (WHERE type = 6 AND time >= TIMESTAMP '2016-04-16 00:00:00' - INTERVAL 3 DAY) AS action_3d_6,
       count(*) FILTER (WHERE type = 1 AND time >= TIMESTAMP '2016-04-16 00:00:00' - INTERVAL 4 DAY) AS action_4d_1,
       count(*) FILTER (WHERE type = 2 AND time >= TIMESTAMP '2016-04-16 00:00:00' - INTERVAL 4 DAY) AS action_4d_2,
       count(*) FILTER (WHERE type = 3 AND time >= TIMESTAMP '2016-04-16 00:00:00' - INTERVAL 4 DAY) AS action_4d_3,
       count(*) FILTER (WHERE type = 4 AND time >= TIMESTAMP '2016-04-16 00:00:00' - INTERVAL 4 DAY) AS action_4d_4,
       count(*) FILTER (WHERE type = 5 AND time >= TIMESTAMP '2016-04-16 00:00:00' - INTERVAL 4 DAY) AS action_4d_5,
       count(*) FILTER (WHERE type = 6 AND time >= TIMESTAMP '2016-04-16 00:00:00' - INTERVAL 4 DAY) AS action_4d_6,
       count(*) FILTER (WHERE type = 1 AND time >= TIMESTAMP '2016-04-16 00:00:00' - INTERVAL 5 DAY) AS action_5d_1,
       count(*) FILTER (WHERE type = 2 AND time >= TIMESTAMP '2016-04-16 00:00:00' - INTERVAL 5 DAY) AS action_5d_2,
       count(*) FILTER (WHERE type = 3 AND time >= TIMESTAMP '2016-04-16 00:00:00' - INTERVAL 5 DAY) AS action_5d_3,
       count(*) FILTER (WHERE type = 4 AND time >= TIMESTAMP '2016-04-16 00:00:00' - INTERVAL 5 DAY) AS action_5d_4,
       count(*) FILTER (WHERE type = 5 AND time >= TIMESTAMP '2016-04-16 00:00:00' - INTERVAL 5 DAY) AS action_5d_5,
       count(*) FILTER (WHERE type = 6 AND time >= TIMESTAMP '2016-04-16 00:00:00' - INTERVAL 5 DAY) AS action_5d_6,
       count(*) FILTER (WHERE type = 1 AND time >= TIMESTAMP '2016-04-16 00:00:00' - INTERVAL 6 DAY) AS action_6d_1,
       count(*) FILTER (WHERE type = 2 AND time >= TIMESTAMP '2016-04-16 00:00:00' - INTERVAL 6 DAY) AS action_6d_2,
       count(*) FILTER (WHERE type = 3 AND time >= TIMESTAMP '2016-04-16 00:00:00' - INTERVAL 6 DAY) AS action_6d_3,
       count(*) FILTER (WHERE type = 4 AND time >= TIMESTAMP '2016-04-16 00:00:00' - INTERVAL 6 DAY) AS action_6d_4,
       count(*) FILTER (WHERE type = 5 AND time >= TIMESTAMP '2016-04-16 00:00:00' - INTERVAL 6 DAY) AS action_6d_5,
       count(*) FILTER (WHERE type = 6 AND time >= TIMESTAMP '2016-04-16 00:00:00' - INTERVAL 6 DAY) AS action_6d_6,
       count(*) FILTER (WHERE type = 1 AND time >= TIMESTAMP '2016-04-16 00:00:00' - INTERVAL 7 DAY) AS action_7d_1,
       count(*) FILTER (WHERE type = 2 AND time >= TIMESTAMP '2016-04-16 00:00:00' - INTERVAL 7 DAY) AS action_7d_2,
       count(*) FILTER (WHERE type = 3 AND time >= TIMESTAMP '2016-04-16 00:00:00' - INTERVAL 7 DAY) AS action_7d_3,
       count(*) FILTER (WHERE type = 4 AND time >= TIMESTAMP '2016-04-16 00:00:00' - INTERVAL 7 DAY) AS action_7d_4,
       count(*) FILTER (WHERE type = 5 AND time >= TIMESTAMP '2016-04-16 00:00:00' - INTERVAL 7 DAY) AS action_7d_5,
       count(*) FILTER (WHERE type = 6 AND time >= TIMESTAMP '2016-04-16 00:00:00' - INTERVAL 7 DAY) AS action_7d_6
FROM L WHERE time >= TIMESTAMP '2016-04-16 00:00:00' - INTERVAL 7 DAY AND time < TIMESTAMP '2016-04-16 00:00:00'
GROUP BY user_id, sku_id
