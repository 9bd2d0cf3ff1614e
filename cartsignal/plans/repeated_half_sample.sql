WITH L AS (
    SELECT user_id, sku_id, time, model_id, type, cate, brand FROM action_log_201602
    UNION ALL SELECT user_id, sku_id, time, model_id, type, cate, brand FROM action_log_201603
    UNION ALL SELECT user_id, sku_id, time, model_id, type, cate, brand FROM action_log_201604
),
labels AS (
    SELECT DISTINCT user_id, sku_id FROM L
    WHERE type = 4 AND time >= TIMESTAMP '2016-04-11 00:00:00' AND time < TIMESTAMP '2016-04-16 00:00:00'
),
drawn AS (
    SELECT CAST(t.trial AS INTEGER) AS trial, l.user_id, l.sku_id,
           row_number() OVER (
               PARTITION BY t.trial
               ORDER BY CAST(('0x' || substr(md5(CAST(l.user_id AS VARCHAR) || ':' || CAST(l.sku_id AS VARCHAR) || ':' || CAST(t.trial AS VARCHAR)), 1, 8)) AS BIGINT), l.user_id, l.sku_id
           ) AS pos,
           count(*) OVER (PARTITION BY t.trial) AS n
    FROM labels l CROSS JOIN range(0, 10) t(trial)
)
SELECT trial, user_id, sku_id FROM drawn WHERE pos <= ceil(n / 2.0)
