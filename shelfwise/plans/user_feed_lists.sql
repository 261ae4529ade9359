-- Every registered user with the personal feed as an ordered key list.
WITH m AS (SELECT DISTINCT parent_asin FROM product_meta),
s AS (
  SELECT u.id AS num_id, i.id AS num_product,
         list_dot_product(CAST(u.features AS DOUBLE[]), CAST(i.features AS DOUBLE[])) AS score
  FROM user_factors u JOIN users x ON x.num = u.id CROSS JOIN item_factors i
),
r AS (SELECT *, row_number() OVER (PARTITION BY num_id ORDER BY round(score, 6) DESC, num_product) AS pos FROM s),
f AS (SELECT r.num_id, list(p.parent_asin ORDER BY r.pos) AS feed
      FROM r JOIN products p ON p.num = r.num_product JOIN m ON m.parent_asin = p.parent_asin
      WHERE r.pos <= 10 GROUP BY r.num_id)
SELECT u.num, u.user_id, coalesce(f.feed, []) AS feed
FROM users u LEFT JOIN f ON f.num_id = u.num
