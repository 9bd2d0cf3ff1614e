SELECT user_id, CAST(DATE '2016-04-16' - user_reg_tm AS INTEGER) AS reg_days,
       CASE WHEN (DATE '2016-04-16' - user_reg_tm) >= 360 THEN 5 WHEN (DATE '2016-04-16' - user_reg_tm) >= 120 THEN 4 WHEN (DATE '2016-04-16' - user_reg_tm) >= 60 THEN 3
                WHEN (DATE '2016-04-16' - user_reg_tm) >= 30 THEN 2 WHEN (DATE '2016-04-16' - user_reg_tm) >= 10 THEN 1 WHEN (DATE '2016-04-16' - user_reg_tm) >= 0 THEN 0 ELSE -1 END AS reg_time
FROM shoppers WHERE user_reg_tm <= DATE '2016-04-16'
