-- Status and similar-product card count of every product page request.
WITH m AS (SELECT DISTINCT ON (parent_asin) * FROM product_meta),
v AS (SELECT id, CAST(features AS DOUBLE[]) AS f FROM item_factors
      WHERE NOT list_bool_and(list_transform(features, lambda x: x = 0))),
s AS (SELECT a.id AS product1, b.id AS product2,
             list_dot_product(a.f, b.f) / (sqrt(list_dot_product(a.f, a.f)) * sqrt(list_dot_product(b.f, b.f))) AS sim
      FROM v a JOIN v b ON a.id <> b.id),
r AS (SELECT *, row_number() OVER (PARTITION BY product1 ORDER BY round(sim, 6) DESC, product2) AS pos FROM s),
c AS (SELECT r.product1, count(*) AS n FROM r
      JOIN products nb ON nb.num = r.product2 JOIN m ON m.parent_asin = nb.parent_asin
      WHERE r.pos <= 10 GROUP BY r.product1),
st AS (
  SELECT a.request_id, a.value, p.num,
         CASE WHEN a.value IS NULL OR NOT EXISTS (SELECT 1 FROM m WHERE m.parent_asin = a.value) THEN 'not_found'
              WHEN p.num IS NULL THEN 'no_id'
              WHEN f.id IS NULL OR list_bool_and(list_transform(f.features, lambda x: x = 0)) THEN 'no_recommendations'
              ELSE 'ok' END AS status
  FROM app_requests a LEFT JOIN products p ON p.parent_asin = a.value
  LEFT JOIN item_factors f ON f.id = p.num
  WHERE a.kind = 'product'
)
SELECT st.request_id, st.value, st.status,
       CAST(CASE WHEN st.status = 'ok' THEN coalesce(c.n, 0) ELSE 0 END AS INT) AS cards
FROM st LEFT JOIN c ON c.product1 = st.num
