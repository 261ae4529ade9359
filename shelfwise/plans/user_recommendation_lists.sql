-- Registered users' top ten items as one nested list each.
WITH s AS (
  SELECT u.id AS num_id, i.id AS num_product,
         list_dot_product(CAST(u.features AS DOUBLE[]), CAST(i.features AS DOUBLE[])) AS rating
  FROM user_factors u JOIN users x ON x.num = u.id CROSS JOIN item_factors i
),
r AS (SELECT *, row_number() OVER (PARTITION BY num_id ORDER BY round(rating, 6) DESC, num_product) AS rank
      FROM s)
SELECT r.num_id,
       list({'num_product': r.num_product, 'rating': r.rating} ORDER BY r.rank) AS recommendations,
       any_value(x.user_id) AS user_id, r.num_id AS user_num
FROM r JOIN users x ON x.num = r.num_id
WHERE r.rank <= 10
GROUP BY r.num_id
