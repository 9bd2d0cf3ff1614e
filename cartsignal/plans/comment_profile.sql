WITH last AS (
SELECT sku_id,
       max(struct_pack(d := dt, v := comment_num)) FILTER (WHERE comment_num IS NOT NULL).v AS comment_num,
       max(struct_pack(d := dt, v := has_bad_comment)) FILTER (WHERE has_bad_comment IS NOT NULL).v AS has_bad_comment,
       max(struct_pack(d := dt, v := bad_comment_rate)) FILTER (WHERE bad_comment_rate IS NOT NULL).v AS bad_comment_rate
FROM comment_snapshots 
GROUP BY sku_id
)
SELECT sku_id, has_bad_comment, bad_comment_rate,
       CAST(coalesce(comment_num = 0, false) AS INTEGER) AS comment_num_0,
       CAST(coalesce(comment_num = 1, false) AS INTEGER) AS comment_num_1,
       CAST(coalesce(comment_num = 2, false) AS INTEGER) AS comment_num_2,
       CAST(coalesce(comment_num = 3, false) AS INTEGER) AS comment_num_3,
       CAST(coalesce(comment_num = 4, false) AS INTEGER) AS comment_num_4
FROM last
