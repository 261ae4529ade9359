-- Registered users' top ten items resolved to catalog cards.
WITH m AS (SELECT DISTINCT ON (parent_asin) * FROM product_meta),
s AS (
  SELECT u.id AS num_id, i.id AS num_product,
         list_dot_product(CAST(u.features AS DOUBLE[]), CAST(i.features AS DOUBLE[])) AS score
  FROM user_factors u JOIN users x ON x.num = u.id CROSS JOIN item_factors i
),
r AS (SELECT *, row_number() OVER (PARTITION BY num_id ORDER BY round(score, 6) DESC, num_product) AS pos FROM s)
SELECT r.num_id, CAST(r.pos AS INT) AS position, p.parent_asin, m.title, m.average_rating,
       m.images[1].large AS image
FROM r JOIN products p ON p.num = r.num_product JOIN m ON m.parent_asin = p.parent_asin
WHERE r.pos <= 10
