-- Per user vector, its ten highest-scoring items among those the user has not reviewed.
WITH rated AS (SELECT DISTINCT u.num AS num_id, p.num AS num_product
               FROM reviews r JOIN users u ON r.user_id = u.user_id JOIN products p ON r.parent_asin = p.parent_asin),
s AS (SELECT u.id AS num_id, i.id AS num_product,
             list_dot_product(CAST(u.features AS DOUBLE[]), CAST(i.features AS DOUBLE[])) AS rating
      FROM user_factors u CROSS JOIN item_factors i),
t AS (SELECT *, row_number() OVER (PARTITION BY num_id ORDER BY round(rating, 6) DESC, num_product) AS rank
      FROM s ANTI JOIN rated USING (num_id, num_product))
SELECT num_id, CAST(rank AS INT) AS rank, num_product, rating FROM t WHERE rank <= 10
