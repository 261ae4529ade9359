-- Each catalog product's similar products resolved to cards.
WITH m AS (SELECT DISTINCT ON (parent_asin) * FROM product_meta),
v AS (SELECT id, CAST(features AS DOUBLE[]) AS f FROM item_factors
      WHERE NOT list_bool_and(list_transform(features, lambda x: x = 0))),
s AS (SELECT a.id AS product1, b.id AS product2,
             list_dot_product(a.f, b.f) / (sqrt(list_dot_product(a.f, a.f)) * sqrt(list_dot_product(b.f, b.f))) AS sim
      FROM v a JOIN v b ON a.id <> b.id),
r AS (SELECT *, row_number() OVER (PARTITION BY product1 ORDER BY round(sim, 6) DESC, product2) AS pos FROM s)
SELECT src.parent_asin, CAST(r.pos AS INT) AS position, nb.parent_asin AS neighbour_asin,
       m.title, m.average_rating, m.images[1].large AS image
FROM r
JOIN products src ON src.num = r.product1
JOIN products nb ON nb.num = r.product2
JOIN m ON m.parent_asin = nb.parent_asin
WHERE r.pos <= 10 AND src.parent_asin IN (SELECT parent_asin FROM m)
