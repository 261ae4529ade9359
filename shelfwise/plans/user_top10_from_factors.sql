-- Ten highest dot-product items per user vector, by brute force over all pairs.
WITH s AS (
  SELECT u.id AS num_id, i.id AS num_product,
         list_dot_product(CAST(u.features AS DOUBLE[]), CAST(i.features AS DOUBLE[])) AS rating
  FROM user_factors u CROSS JOIN item_factors i
),
r AS (SELECT *, row_number() OVER (PARTITION BY num_id ORDER BY round(rating, 6) DESC, num_product) AS rank
      FROM s)
SELECT num_id, CAST(rank AS INT) AS rank, num_product, rating FROM r WHERE rank <= 10
