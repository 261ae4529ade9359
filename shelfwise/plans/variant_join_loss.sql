-- Reviews per product by the parent key join against the variant key join.
WITH k AS (SELECT r.* FROM reviews r
           WHERE r.rating IS NOT NULL AND r.user_id IN (SELECT user_id FROM users)),
bp AS (SELECT parent_asin, count(*) AS n FROM k GROUP BY parent_asin),
bv AS (SELECT asin AS parent_asin, count(*) AS n FROM k GROUP BY asin),
j AS (SELECT p.parent_asin, coalesce(bp.n, 0) AS by_parent, coalesce(bv.n, 0) AS by_variant
      FROM products p LEFT JOIN bp USING (parent_asin) LEFT JOIN bv USING (parent_asin))
SELECT parent_asin, by_parent, by_variant, by_parent - by_variant AS lost
FROM j WHERE by_parent > 0 OR by_variant > 0
