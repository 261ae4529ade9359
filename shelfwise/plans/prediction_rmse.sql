-- RMSE of the saved model's predictions over all scored interactions.
WITH s AS (
  SELECT r.rating,
         CAST(CAST(list_dot_product(CAST(uf.features AS DOUBLE[]), CAST(itf.features AS DOUBLE[])) AS FLOAT) AS DOUBLE) AS prediction
  FROM reviews r
  JOIN users u ON r.user_id = u.user_id
  JOIN products p ON r.parent_asin = p.parent_asin
  JOIN user_factors uf ON uf.id = u.num
  JOIN item_factors itf ON itf.id = p.num
  WHERE r.rating IS NOT NULL
)
SELECT count(*) AS scored_rows, sqrt(avg((prediction - rating) ^ 2)) AS rmse FROM s
