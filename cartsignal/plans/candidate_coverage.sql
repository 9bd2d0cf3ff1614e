WITH log AS (
    SELECT user_id, sku_id, time, type, cate, brand FROM action_log_201602
    UNION ALL SELECT user_id, sku_id, time, type, cate, brand FROM action_log_201603
    UNION ALL SELECT user_id, sku_id, time, type, cate, brand FROM action_log_201604),
windows AS (
    SELECT CAST(c AS TIMESTAMP) AS c, d
    FROM generate_series(TIMESTAMP '2016-04-05', TIMESTAMP '2016-04-11', INTERVAL 1 DAY) AS t(c), (VALUES (7), (30)) AS v(d)),
latest AS (
    SELECT c, d, user_id, sku_id, cate
    FROM windows JOIN log ON time >= c - to_days(d) AND time < c
    WHERE cate IS NOT NULL AND brand IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY c, d, user_id, sku_id ORDER BY time DESC, cate DESC, brand DESC) = 1),
candidates AS (SELECT c, d, user_id, sku_id FROM latest WHERE cate = 8),
bought AS (
    SELECT DISTINCT c, d, user_id, sku_id
    FROM windows JOIN log ON time >= c AND time < c + INTERVAL 5 DAY
    WHERE type = 4 AND cate = 8),
counts AS (
    SELECT c, d,
        (SELECT count(*) FROM candidates x WHERE x.c = w.c AND x.d = w.d) AS candidates,
        (SELECT count(*) FROM bought x WHERE x.c = w.c AND x.d = w.d) AS bought,
        (SELECT count(*) FROM bought x JOIN candidates USING (c, d, user_id, sku_id) WHERE x.c = w.c AND x.d = w.d) AS covered
    FROM windows w)
SELECT CAST(c AS DATE) AS cutoff, CAST(d AS INTEGER) AS lookback_days, candidates, bought, covered,
    CASE WHEN bought > 0 THEN covered / bought END AS coverage
FROM counts
