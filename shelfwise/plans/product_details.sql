-- Detail fields of the product page for every distinct catalog record.
WITH m AS (SELECT DISTINCT ON (parent_asin) * FROM product_meta)
SELECT parent_asin,
       images[1].large AS image,
       array_to_string(categories, ', ') AS categories,
       details['Item Weight'] AS item_weight,
       details['Product Dimensions'] AS dimensions,
       details['Date First Available'] AS first_available,
       coalesce(nullif(details['color'], ''), nullif(details['Color'], '')) AS color,
       average_rating,
       rating_number,
       CASE WHEN price IS NULL OR price = '' THEN NULL
            WHEN regexp_matches(trim(price), '^-?[0-9]+(\.[0-9]+)?$')
                 AND CAST(trim(price) AS DOUBLE) = 0 THEN NULL
            ELSE price END AS price
FROM m
