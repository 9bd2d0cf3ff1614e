WITH L AS (
    SELECT user_id, sku_id, time, model_id, type, cate, brand FROM action_log_201602
    UNION ALL SELECT user_id, sku_id, time, model_id, type, cate, brand FROM action_log_201603
    UNION ALL SELECT user_id, sku_id, time, model_id, type, cate, brand FROM action_log_201604
),
active AS (SELECT DISTINCT user_id FROM L WHERE time >= TIMESTAMP '2016-04-16 00:00:00' - INTERVAL 7 DAY AND time < TIMESTAMP '2016-04-16 00:00:00'),
profile AS (
    SELECT user_id,
           CAST(coalesce((CASE age WHEN '-1' THEN 0 WHEN '15岁以下' THEN 1 WHEN '16-25岁' THEN 2 WHEN '26-35岁' THEN 3
                WHEN '36-45岁' THEN 4 WHEN '46-55岁' THEN 5 WHEN '56岁以上' THEN 6 ELSE -1 END) = -1, false) AS INTEGER) AS age_n1,
       CAST(coalesce((CASE age WHEN '-1' THEN 0 WHEN '15岁以下' THEN 1 WHEN '16-25岁' THEN 2 WHEN '26-35岁' THEN 3
                WHEN '36-45岁' THEN 4 WHEN '46-55岁' THEN 5 WHEN '56岁以上' THEN 6 ELSE -1 END) = 0, false) AS INTEGER) AS age_0,
       CAST(coalesce((CASE age WHEN '-1' THEN 0 WHEN '15岁以下' THEN 1 WHEN '16-25岁' THEN 2 WHEN '26-35岁' THEN 3
                WHEN '36-45岁' THEN 4 WHEN '46-55岁' THEN 5 WHEN '56岁以上' THEN 6 ELSE -1 END) = 1, false) AS INTEGER) AS age_1,
       CAST(coalesce((CASE age WHEN '-1' THEN 0 WHEN '15岁以下' THEN 1 WHEN '16-25岁' THEN 2 WHEN '26-35岁' THEN 3
                WHEN '36-45岁' THEN 4 WHEN '46-55岁' THEN 5 WHEN '56岁以上' THEN 6 ELSE -1 END) = 2, false) AS INTEGER) AS age_2,
       CAST(coalesce((CASE age WHEN '-1' THEN 0 WHEN '15岁以下' THEN 1 WHEN '16-25岁' THEN 2 WHEN '26-35岁' THEN 3
                WHEN '36-45岁' THEN 4 WHEN '46-55岁' THEN 5 WHEN '56岁以上' THEN 6 ELSE -1 END) = 3, false) AS INTEGER) AS age_3,
       CAST(coalesce((CASE age WHEN '-1' THEN 0 WHEN '15岁以下' THEN 1 WHEN '16-25岁' THEN 2 WHEN '26-35岁' THEN 3
                WHEN '36-45岁' THEN 4 WHEN '46-55岁' THEN 5 WHEN '56岁以上' THEN 6 ELSE -1 END) = 4, false) AS INTEGER) AS age_4,
       CAST(coalesce((CASE age WHEN '-1' THEN 0 WHEN '15岁以下' THEN 1 WHEN '16-25岁' THEN 2 WHEN '26-35岁' THEN 3
                WHEN '36-45岁' THEN 4 WHEN '46-55岁' THEN 5 WHEN '56岁以上' THEN 6 ELSE -1 END) = 5, false) AS INTEGER) AS age_5,
       CAST(coalesce((CASE age WHEN '-1' THEN 0 WHEN '15岁以下' THEN 1 WHEN '16-25岁' THEN 2 WHEN '26-35岁' THEN 3
                WHEN '36-45岁' THEN 4 WHEN '46-55岁' THEN 5 WHEN '56岁以上' THEN 6 ELSE -1 END) = 6, false) AS INTEGER) AS age_6,
       CAST(coalesce(sex = 0, false) AS INTEGER) AS sex_0,
       CAST(coalesce(sex = 1, false) AS INTEGER) AS sex_1,
       CAST(coalesce(sex = 2, false) AS INTEGER) AS sex_2,
       CAST(coalesce(user_lv_cd = 1, false) AS INTEGER) AS user_lv_cd_1,
       CAST(coalesce(user_lv_cd = 2, false) AS INTEGER) AS user_lv_cd_2,
       CAST(coalesce(user_lv_cd = 3, false) AS INTEGER) AS user_lv_cd_3,
       CAST(coalesce(user_lv_cd = 4, false) AS INTEGER) AS user_lv_cd_4,
       CAST(coalesce(user_lv_cd = 5, false) AS INTEGER) AS user_lv_cd_5,
           CAST(coalesce((CASE WHEN (DATE '2016-04-16' - user_reg_tm) >= 360 THEN 5 WHEN (DATE '2016-04-16' - user_reg_tm) >= 120 THEN 4 WHEN (DATE '2016-04-16' - user_reg_tm) >= 60 THEN 3
                WHEN (DATE '2016-04-16' - user_reg_tm) >= 30 THEN 2 WHEN (DATE '2016-04-16' - user_reg_tm) >= 10 THEN 1 WHEN (DATE '2016-04-16' - user_reg_tm) >= 0 THEN 0 ELSE -1 END) = 0, false) AS INTEGER) AS reg_time_0,
       CAST(coalesce((CASE WHEN (DATE '2016-04-16' - user_reg_tm) >= 360 THEN 5 WHEN (DATE '2016-04-16' - user_reg_tm) >= 120 THEN 4 WHEN (DATE '2016-04-16' - user_reg_tm) >= 60 THEN 3
                WHEN (DATE '2016-04-16' - user_reg_tm) >= 30 THEN 2 WHEN (DATE '2016-04-16' - user_reg_tm) >= 10 THEN 1 WHEN (DATE '2016-04-16' - user_reg_tm) >= 0 THEN 0 ELSE -1 END) = 1, false) AS INTEGER) AS reg_time_1,
       CAST(coalesce((CASE WHEN (DATE '2016-04-16' - user_reg_tm) >= 360 THEN 5 WHEN (DATE '2016-04-16' - user_reg_tm) >= 120 THEN 4 WHEN (DATE '2016-04-16' - user_reg_tm) >= 60 THEN 3
                WHEN (DATE '2016-04-16' - user_reg_tm) >= 30 THEN 2 WHEN (DATE '2016-04-16' - user_reg_tm) >= 10 THEN 1 WHEN (DATE '2016-04-16' - user_reg_tm) >= 0 THEN 0 ELSE -1 END) = 2, false) AS INTEGER) AS reg_time_2,
       CAST(coalesce((CASE WHEN (DATE '2016-04-16' - user_reg_tm) >= 360 THEN 5 WHEN (DATE '2016-04-16' - user_reg_tm) >= 120 THEN 4 WHEN (DATE '2016-04-16' - user_reg_tm) >= 60 THEN 3
                WHEN (DATE '2016-04-16' - user_reg_tm) >= 30 THEN 2 WHEN (DATE '2016-04-16' - user_reg_tm) >= 10 THEN 1 WHEN (DATE '2016-04-16' - user_reg_tm) >= 0 THEN 0 ELSE -1 END) = 3, false) AS INTEGER) AS reg_time_3,
       CAST(coalesce((CASE WHEN (DATE '2016-04-16' - user_reg_tm) >= 360 THEN 5 WHEN (DATE '2016-04-16' - user_reg_tm) >= 120 THEN 4 WHEN (DATE '2016-04-16' - user_reg_tm) >= 60 THEN 3
                WHEN (DATE '2016-04-16' - user_reg_tm) >= 30 THEN 2 WHEN (DATE '2016-04-16' - user_reg_tm) >= 10 THEN 1 WHEN (DATE '2016-04-16' - user_reg_tm) >= 0 THEN 0 ELSE -1 END) = 4, false) AS INTEGER) AS reg_time_4,
       CAST(coalesce((CASE WHEN (DATE '2016-04-16' - user_reg_tm) >= 360 THEN 5 WHEN (DATE '2016-04-16' - user_reg_tm) >= 120 THEN 4 WHEN (DATE '2016-04-16' - user_reg_tm) >= 60 THEN 3
                WHEN (DATE '2016-04-16' - user_reg_tm) >= 30 THEN 2 WHEN (DATE '2016-04-16' - user_reg_tm) >= 10 THEN 1 WHEN (DATE '2016-04-16' - user_reg_tm) >= 0 THEN 0 ELSE -1 END) = 5, false) AS INTEGER) AS reg_time_5
    FROM shoppers WHERE user_reg_tm <= DATE '2016-04-16'
)
SELECT a.user_id, p.* EXCLUDE (user_id) FROM active a LEFT JOIN profile p USING (user_id)
