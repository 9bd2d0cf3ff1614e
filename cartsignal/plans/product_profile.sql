SELECT sku_id, cate, brand,
       CAST(coalesce(a1 = -1, false) AS INTEGER) AS a1_n1,
       CAST(coalesce(a1 = 1, false) AS INTEGER) AS a1_1,
       CAST(coalesce(a1 = 2, false) AS INTEGER) AS a1_2,
       CAST(coalesce(a1 = 3, false) AS INTEGER) AS a1_3,
       CAST(coalesce(a2 = -1, false) AS INTEGER) AS a2_n1,
       CAST(coalesce(a2 = 1, false) AS INTEGER) AS a2_1,
       CAST(coalesce(a2 = 2, false) AS INTEGER) AS a2_2,
       CAST(coalesce(a3 = -1, false) AS INTEGER) AS a3_n1,
       CAST(coalesce(a3 = 1, false) AS INTEGER) AS a3_1,
       CAST(coalesce(a3 = 2, false) AS INTEGER) AS a3_2
FROM skus
