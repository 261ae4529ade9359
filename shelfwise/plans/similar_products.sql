-- Ten most cosine-similar other non-zero items per non-zero item.
WITH v AS (SELECT id, CAST(features AS DOUBLE[]) AS f FROM item_factors
           WHERE NOT list_bool_and(list_transform(features, lambda x: x = 0))),
s AS (SELECT a.id AS product1, b.id AS product2,
             list_dot_product(a.f, b.f) / (sqrt(list_dot_product(a.f, a.f)) * sqrt(list_dot_product(b.f, b.f))) AS sim
      FROM v a JOIN v b ON a.id <> b.id),
r AS (SELECT *, row_number() OVER (PARTITION BY product1 ORDER BY round(sim, 6) DESC, product2) AS pos FROM s),
l AS (SELECT product1, list(product2 ORDER BY pos) AS recommendations FROM r WHERE pos <= 10 GROUP BY product1)
SELECT v.id AS product1, coalesce(l.recommendations, []) AS recommendations
FROM v LEFT JOIN l ON l.product1 = v.id
