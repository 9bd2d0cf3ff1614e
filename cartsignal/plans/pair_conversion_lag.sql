WITH log AS (
    SELECT user_id, sku_id, time, type FROM action_log_201602
    UNION ALL SELECT user_id, sku_id, time, type FROM action_log_201603
    UNION ALL SELECT user_id, sku_id, time, type FROM action_log_201604),
added AS (SELECT user_id, sku_id, min(time) AS a FROM log WHERE type = 2 GROUP BY ALL),
bought AS (SELECT DISTINCT user_id, sku_id, time AS b FROM log WHERE type = 4)
SELECT user_id, sku_id, CAST(floor((epoch_us(min(b) FILTER (WHERE b >= a)) - epoch_us(any_value(a))) / 86400000000) AS BIGINT) AS lag_days
FROM bought LEFT JOIN added USING (user_id, sku_id)
GROUP BY user_id, sku_id
