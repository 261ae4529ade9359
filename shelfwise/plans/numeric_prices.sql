-- Price text next to its value as a number, null unless a plain decimal.
WITH m AS (SELECT DISTINCT ON (parent_asin) * FROM product_meta)
SELECT parent_asin,
       price AS price_text,
       CASE WHEN regexp_matches(trim(price), '^-?[0-9]+(\.[0-9]+)?$')
            THEN CAST(trim(price) AS DOUBLE) END AS price
FROM m
