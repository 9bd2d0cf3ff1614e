WITH L AS (
    SELECT user_id, sku_id, time, model_id, type, cate, brand FROM action_log_201602
    UNION ALL SELECT user_id, sku_id, time, model_id, type, cate, brand FROM action_log_201603
    UNION ALL SELECT user_id, sku_id, time, model_id, type, cate, brand FROM action_log_201604
),
sums AS (
    SELECT user_id, sku_id, cate, brand,
           coalesce(sum(CAST(round(exp(-(date_diff('microsecond', time, TIMESTAMP '2016-04-16 00:00:00') // 86400000000)), 15) AS DECIMAL(18,15))) FILTER (WHERE type = 1), 0) AS w1,
           coalesce(sum(CAST(round(exp(-(date_diff('microsecond', time, TIMESTAMP '2016-04-16 00:00:00') // 86400000000)), 15) AS DECIMAL(18,15))) FILTER (WHERE type = 2), 0) AS w2,
           coalesce(sum(CAST(round(exp(-(date_diff('microsecond', time, TIMESTAMP '2016-04-16 00:00:00') // 86400000000)), 15) AS DECIMAL(18,15))) FILTER (WHERE type = 3), 0) AS w3,
           coalesce(sum(CAST(round(exp(-(date_diff('microsecond', time, TIMESTAMP '2016-04-16 00:00:00') // 86400000000)), 15) AS DECIMAL(18,15))) FILTER (WHERE type = 4), 0) AS w4,
           coalesce(sum(CAST(round(exp(-(date_diff('microsecond', time, TIMESTAMP '2016-04-16 00:00:00') // 86400000000)), 15) AS DECIMAL(18,15))) FILTER (WHERE type = 5), 0) AS w5,
           coalesce(sum(CAST(round(exp(-(date_diff('microsecond', time, TIMESTAMP '2016-04-16 00:00:00') // 86400000000)), 15) AS DECIMAL(18,15))) FILTER (WHERE type = 6), 0) AS w6
    FROM L
    WHERE time >= TIMESTAMP '2016-04-16 00:00:00' - INTERVAL 7 DAY AND time < TIMESTAMP '2016-04-16 00:00:00' AND cate IS NOT NULL AND brand IS NOT NULL
    GROUP BY user_id, sku_id, cate, brand
),
scored AS (
    SELECT user_id, sku_id, brand, round((w1 + 6 * w2 + 10 * w4 + 3 * w5 + w6) / 10, 6) AS score
    FROM sums WHERE cate = 8
),
top AS (SELECT * FROM scored ORDER BY score DESC, user_id, sku_id, brand LIMIT 1500),
best AS (SELECT user_id, max(score) AS score FROM top GROUP BY user_id)
SELECT DISTINCT t.user_id, t.sku_id FROM top t JOIN best b ON t.user_id = b.user_id AND t.score = b.score
