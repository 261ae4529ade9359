-- Leaderboard and personal card counts of every home page request.
WITH m AS (SELECT DISTINCT ON (parent_asin) * FROM product_meta),
board AS (SELECT count(*) AS n FROM (SELECT * FROM m WHERE rating_number >= 50
          ORDER BY average_rating DESC NULLS LAST, rating_number DESC, parent_asin LIMIT 10)),
s AS (
  SELECT u.id AS num_id, i.id AS num_product,
         list_dot_product(CAST(u.features AS DOUBLE[]), CAST(i.features AS DOUBLE[])) AS score
  FROM user_factors u JOIN users x ON x.num = u.id CROSS JOIN item_factors i
),
r AS (SELECT *, row_number() OVER (PARTITION BY num_id ORDER BY round(score, 6) DESC, num_product) AS pos FROM s),
f AS (SELECT r.num_id, count(*) AS n
      FROM r JOIN products p ON p.num = r.num_product JOIN m ON m.parent_asin = p.parent_asin
      WHERE r.pos <= 10 GROUP BY r.num_id)
SELECT a.request_id, a.session_user, CAST((SELECT n FROM board) AS INT) AS top_cards,
       CAST(coalesce(f.n, 0) AS INT) AS personal_cards
FROM app_requests a LEFT JOIN f ON f.num_id = a.session_user
WHERE a.kind = 'home'
