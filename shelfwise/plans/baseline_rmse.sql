-- Holdout RMSE of the global and per-item training means.
WITH s AS (
  SELECT u.num AS num_id, p.num AS num_product, r.rating,
         substr(md5('42:' || u.num || ':' || p.num), 1, 4) < 'cccd' AS is_train
  FROM reviews r
  JOIN users u ON r.user_id = u.user_id
  JOIN products p ON r.parent_asin = p.parent_asin
  WHERE r.rating IS NOT NULL
),
g AS (SELECT avg(rating) AS g FROM s WHERE is_train),
im AS (SELECT num_product, avg(rating) AS m FROM s WHERE is_train GROUP BY num_product),
t AS (SELECT s.rating, coalesce(im.m, g.g) AS item_pred, g.g AS global_pred
      FROM s LEFT JOIN im USING (num_product), g WHERE NOT s.is_train)
SELECT (SELECT count(*) FROM s WHERE is_train) AS train_rows,
       (SELECT count(*) FROM s WHERE NOT is_train) AS test_rows,
       (SELECT sqrt(avg((rating - global_pred) ^ 2)) FROM t) AS global_mean_rmse,
       (SELECT sqrt(avg((rating - item_pred) ^ 2)) FROM t) AS item_mean_rmse
