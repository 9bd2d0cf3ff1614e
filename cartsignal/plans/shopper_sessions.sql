WITH log AS (
    SELECT user_id, sku_id, time, type FROM action_log_201602
    UNION ALL SELECT user_id, sku_id, time, type FROM action_log_201603
    UNION ALL SELECT user_id, sku_id, time, type FROM action_log_201604),
marked AS (
    SELECT *, coalesce(time - lag(time) OVER w > INTERVAL 30 MINUTE, TRUE) AS opens
    FROM log WINDOW w AS (PARTITION BY user_id ORDER BY time)),
numbered AS (
    SELECT *, sum(CAST(opens AS INT)) OVER (PARTITION BY user_id ORDER BY time ROWS UNBOUNDED PRECEDING) AS visit
    FROM marked)
SELECT user_id, min(time) AS session_start, max(time) AS session_end, count(*) AS events,
       count(DISTINCT sku_id) AS products, count(*) FILTER (WHERE type = 2) AS cart_adds,
       count(*) FILTER (WHERE type = 4) AS purchases
FROM numbered GROUP BY user_id, visit
