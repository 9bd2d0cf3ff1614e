WITH log AS (
    SELECT user_id, sku_id, time, type FROM action_log_201602
    UNION ALL SELECT user_id, sku_id, time, type FROM action_log_201603
    UNION ALL SELECT user_id, sku_id, time, type FROM action_log_201604)
SELECT user_id, sku_id, max(time) AS added
FROM log AS l
WHERE type = 2 AND NOT EXISTS (
    SELECT 1 FROM log AS c
    WHERE c.user_id = l.user_id AND c.sku_id = l.sku_id AND c.type IN (3, 4) AND c.time >= l.time)
GROUP BY user_id, sku_id
