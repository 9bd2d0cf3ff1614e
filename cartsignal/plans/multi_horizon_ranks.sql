WITH L AS (
    SELECT user_id, sku_id, time, model_id, type, cate, brand FROM action_log_201602
    UNION ALL SELECT user_id, sku_id, time, model_id, type, cate, brand FROM action_log_201603
    UNION ALL SELECT user_id, sku_id, time, model_id, type, cate, brand FROM action_log_201604
),
rows AS (
    SELECT * FROM L
    WHERE time >= TIMESTAMP '2016-04-16 00:00:00' - INTERVAL 7 DAY AND time < TIMESTAMP '2016-04-16 00:00:00' AND cate IS NOT NULL AND brand IS NOT NULL
),
horizons AS (SELECT CAST(i AS INTEGER) AS horizon FROM range(1, 8) t(i)),
active AS (
    SELECT r.user_id, r.sku_id, h.horizon,
           coalesce(sum(CAST(round(exp(-(date_diff('microsecond', time, TIMESTAMP '2016-04-16 00:00:00') // 86400000000)), 15) AS DECIMAL(18,15))) FILTER (WHERE type = 1), 0) AS w1,
           coalesce(sum(CAST(round(exp(-(date_diff('microsecond', time, TIMESTAMP '2016-04-16 00:00:00') // 86400000000)), 15) AS DECIMAL(18,15))) FILTER (WHERE type = 2), 0) AS w2,
           coalesce(sum(CAST(round(exp(-(date_diff('microsecond', time, TIMESTAMP '2016-04-16 00:00:00') // 86400000000)), 15) AS DECIMAL(18,15))) FILTER (WHERE type = 3), 0) AS w3,
           coalesce(sum(CAST(round(exp(-(date_diff('microsecond', time, TIMESTAMP '2016-04-16 00:00:00') // 86400000000)), 15) AS DECIMAL(18,15))) FILTER (WHERE type = 4), 0) AS w4,
           coalesce(sum(CAST(round(exp(-(date_diff('microsecond', time, TIMESTAMP '2016-04-16 00:00:00') // 86400000000)), 15) AS DECIMAL(18,15))) FILTER (WHERE type = 5), 0) AS w5,
           coalesce(sum(CAST(round(exp(-(date_diff('microsecond', time, TIMESTAMP '2016-04-16 00:00:00') // 86400000000)), 15) AS DECIMAL(18,15))) FILTER (WHERE type = 6), 0) AS w6
    FROM rows r JOIN horizons h ON r.time >= TIMESTAMP '2016-04-16 00:00:00' - h.horizon * INTERVAL 1 DAY
    GROUP BY r.user_id, r.sku_id, h.horizon
),
ranked AS (
    SELECT a.user_id, a.sku_id, h.horizon,
       CAST(coalesce(rank() OVER (PARTITION BY a.user_id, h.horizon ORDER BY a.w1 DESC), 0) AS INTEGER) AS sort_1,
       CAST(coalesce(rank() OVER (PARTITION BY a.user_id, h.horizon ORDER BY a.w2 DESC), 0) AS INTEGER) AS sort_2,
       CAST(coalesce(rank() OVER (PARTITION BY a.user_id, h.horizon ORDER BY a.w3 DESC), 0) AS INTEGER) AS sort_3,
       CAST(coalesce(rank() OVER (PARTITION BY a.user_id, h.horizon ORDER BY a.w4 DESC), 0) AS INTEGER) AS sort_4,
       CAST(coalesce(rank() OVER (PARTITION BY a.user_id, h.horizon ORDER BY a.w5 DESC), 0) AS INTEGER) AS sort_5,
       CAST(coalesce(rank() OVER (PARTITION BY a.user_id, h.horizon ORDER BY a.w6 DESC), 0) AS INTEGER) AS sort_6,
       CAST(coalesce(rank() OVER (PARTITION BY a.sku_id, h.horizon ORDER BY a.w1 DESC), 0) AS INTEGER) AS isort_1,
       CAST(coalesce(rank() OVER (PARTITION BY a.sku_id, h.horizon ORDER BY a.w2 DESC), 0) AS INTEGER) AS isort_2,
       CAST(coalesce(rank() OVER (PARTITION BY a.sku_id, h.horizon ORDER BY a.w3 DESC), 0) AS INTEGER) AS isort_3,
       CAST(coalesce(rank() OVER (PARTITION BY a.sku_id, h.horizon ORDER BY a.w4 DESC), 0) AS INTEGER) AS isort_4,
       CAST(coalesce(rank() OVER (PARTITION BY a.sku_id, h.horizon ORDER BY a.w5 DESC), 0) AS INTEGER) AS isort_5,
       CAST(coalesce(rank() OVER (PARTITION BY a.sku_id, h.horizon ORDER BY a.w6 DESC), 0) AS INTEGER) AS isort_6
    FROM active a JOIN horizons h ON a.horizon = h.horizon
),
pairs AS (SELECT DISTINCT user_id, sku_id FROM rows)
SELECT p.user_id, p.sku_id, h.horizon,
       coalesce(r.sort_1, 0) AS sort_1, coalesce(r.sort_2, 0) AS sort_2, coalesce(r.sort_3, 0) AS sort_3, coalesce(r.sort_4, 0) AS sort_4, coalesce(r.sort_5, 0) AS sort_5, coalesce(r.sort_6, 0) AS sort_6, coalesce(r.isort_1, 0) AS isort_1, coalesce(r.isort_2, 0) AS isort_2, coalesce(r.isort_3, 0) AS isort_3, coalesce(r.isort_4, 0) AS isort_4, coalesce(r.isort_5, 0) AS isort_5, coalesce(r.isort_6, 0) AS isort_6
FROM pairs p CROSS JOIN horizons h
LEFT JOIN ranked r ON r.user_id = p.user_id AND r.sku_id = p.sku_id AND r.horizon = h.horizon
