WITH L AS (
    SELECT user_id, sku_id, time, model_id, type, cate, brand FROM action_log_201602
    UNION ALL SELECT user_id, sku_id, time, model_id, type, cate, brand FROM action_log_201603
    UNION ALL SELECT user_id, sku_id, time, model_id, type, cate, brand FROM action_log_201604
),
cutoffs AS (SELECT CAST(d AS TIMESTAMP) AS cutoff FROM range(DATE '2016-02-08', DATE '2016-04-17', INTERVAL 1 DAY) t(d))
SELECT CAST(c.cutoff AS DATE) AS cutoff, L.sku_id, count(*) AS cnt,
       CAST(count(*) FILTER (WHERE type = 1) + 6 * count(*) FILTER (WHERE type = 2) + 10 * count(*) FILTER (WHERE type = 4)
            + 3 * count(*) FILTER (WHERE type = 5) + count(*) FILTER (WHERE type = 6) AS DOUBLE) / 10 AS trend
FROM L JOIN cutoffs c ON L.time >= c.cutoff - INTERVAL 7 DAY AND L.time < c.cutoff
GROUP BY 1, 2
