WITH log AS (
    SELECT user_id, sku_id, time, type, cate FROM action_log_201602
    UNION ALL SELECT user_id, sku_id, time, type, cate FROM action_log_201603
    UNION ALL SELECT user_id, sku_id, time, type, cate FROM action_log_201604),
past AS (SELECT * FROM log WHERE time < TIMESTAMP '2016-04-16'),
carts AS (SELECT DISTINCT user_id, sku_id FROM past WHERE type = 2 AND cate = 8),
basket AS (SELECT DISTINCT user_id, sku_id FROM past WHERE type = 2 AND cate = 8 AND time >= TIMESTAMP '2016-04-09'),
size AS (SELECT sku_id, count(*) AS n FROM carts GROUP BY sku_id),
alike AS (
    SELECT p.sku_id AS p, q.sku_id AS q,
           CAST(count(*) / sqrt(any_value(a.n) * any_value(b.n)) AS DECIMAL(28, 15)) AS likeness
    FROM carts p JOIN carts q ON p.user_id = q.user_id
    JOIN size a ON a.sku_id = p.sku_id JOIN size b ON b.sku_id = q.sku_id
    GROUP BY ALL),
scored AS (
    SELECT user_id, q AS sku_id, CAST(round(sum(likeness), 6) AS DOUBLE) AS score
    FROM basket JOIN alike ON basket.sku_id = alike.p GROUP BY ALL),
new AS (
    SELECT * FROM scored AS s
    WHERE score > 0 AND NOT EXISTS (SELECT 1 FROM past WHERE past.user_id = s.user_id AND past.sku_id = s.sku_id))
SELECT user_id, sku_id, score, CAST(row_number() OVER (PARTITION BY user_id ORDER BY score DESC, sku_id) AS INT) AS rank
FROM new QUALIFY rank <= 10
