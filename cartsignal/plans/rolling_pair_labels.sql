WITH L AS (
    SELECT user_id, sku_id, time, model_id, type, cate, brand FROM action_log_201602
    UNION ALL SELECT user_id, sku_id, time, model_id, type, cate, brand FROM action_log_201603
    UNION ALL SELECT user_id, sku_id, time, model_id, type, cate, brand FROM action_log_201604
),
cutoffs AS (SELECT CAST(d AS DATE) AS cutoff FROM range(DATE '2016-04-05', DATE '2016-04-12', INTERVAL 1 DAY) t(d))
SELECT DISTINCT c.cutoff, L.user_id, L.sku_id, 1 AS label
FROM L JOIN cutoffs c
  ON L.time >= CAST(c.cutoff AS TIMESTAMP) AND L.time < CAST(c.cutoff AS TIMESTAMP) + INTERVAL 5 DAY
WHERE L.type = 4
