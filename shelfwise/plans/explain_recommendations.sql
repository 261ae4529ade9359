-- The most similar liked product for each of a user's ten recommendations, by brute force.
WITH s AS (
  SELECT u.id AS num_id, i.id AS num_product,
         list_dot_product(CAST(u.features AS DOUBLE[]), CAST(i.features AS DOUBLE[])) AS score
  FROM user_factors u CROSS JOIN item_factors i
),
r AS (SELECT *, row_number() OVER (PARTITION BY num_id ORDER BY round(score, 6) DESC, num_product) AS rank FROM s),
top AS (SELECT num_id, CAST(rank AS INT) AS rank, num_product FROM r WHERE rank <= 10),
v AS (SELECT id, CAST(features AS DOUBLE[]) AS f FROM item_factors
      WHERE NOT list_bool_and(list_transform(features, lambda x: x = 0))),
liked AS (
  SELECT DISTINCT u.num AS num_id, p.num AS reason
  FROM reviews r JOIN users u ON r.user_id = u.user_id JOIN products p ON r.parent_asin = p.parent_asin
  WHERE r.rating >= 4
),
pairs AS (
  SELECT num_id, rank, reason,
         list_dot_product(a.f, b.f) / (sqrt(list_dot_product(a.f, a.f)) * sqrt(list_dot_product(b.f, b.f))) AS similarity
  FROM top JOIN liked USING (num_id) JOIN v a ON a.id = num_product JOIN v b ON b.id = reason
  WHERE reason <> num_product
),
best AS (
  SELECT *, row_number() OVER (PARTITION BY num_id, rank ORDER BY round(similarity, 6) DESC, reason) AS place FROM pairs
)
SELECT num_id, rank, num_product, reason, similarity
FROM top LEFT JOIN (SELECT * FROM best WHERE place = 1) USING (num_id, rank)
