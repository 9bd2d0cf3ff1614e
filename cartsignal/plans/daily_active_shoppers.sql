SELECT CAST(time AS DATE) AS day, count(DISTINCT user_id) AS shoppers, count(DISTINCT sku_id) AS products
FROM (
    SELECT user_id, sku_id, time FROM action_log_201602
    UNION ALL SELECT user_id, sku_id, time FROM action_log_201603
    UNION ALL SELECT user_id, sku_id, time FROM action_log_201604)
GROUP BY day
