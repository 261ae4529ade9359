-- Per user vector, how many of its top ten items the user already reviewed.
WITH s AS (
  SELECT u.id AS num_id, i.id AS num_product,
         list_dot_product(CAST(u.features AS DOUBLE[]), CAST(i.features AS DOUBLE[])) AS score
  FROM user_factors u CROSS JOIN item_factors i
),
t AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY num_id ORDER BY round(score, 6) DESC, num_product) AS rank
                     FROM s) WHERE rank <= 10),
rated AS (SELECT DISTINCT u.num AS num_id, p.num AS num_product
          FROM reviews r JOIN users u ON r.user_id = u.user_id
          JOIN products p ON r.parent_asin = p.parent_asin WHERE r.rating IS NOT NULL)
SELECT t.num_id, CAST(count(*) AS INT) AS recommended, CAST(count(rated.num_id) AS INT) AS already_rated
FROM t LEFT JOIN rated USING (num_id, num_product)
GROUP BY t.num_id
