-- Status of every product page request.
SELECT a.request_id, a.value, p.num,
       CASE WHEN a.value IS NULL OR NOT EXISTS (SELECT 1 FROM product_meta m WHERE m.parent_asin = a.value)
              THEN 'not_found'
            WHEN p.num IS NULL THEN 'no_id'
            WHEN f.id IS NULL OR list_bool_and(list_transform(f.features, lambda x: x = 0))
              THEN 'no_recommendations'
            ELSE 'ok' END AS status
FROM app_requests a
LEFT JOIN products p ON p.parent_asin = a.value
LEFT JOIN item_factors f ON f.id = p.num
WHERE a.kind = 'product'
