-- The leaderboard resolved to catalog cards.
WITH m AS (SELECT DISTINCT ON (parent_asin) * FROM product_meta),
board AS (
  SELECT CAST(row_number() OVER (ORDER BY average_rating DESC NULLS LAST,
                                          rating_number DESC NULLS LAST, parent_asin) AS INT) AS rank,
         parent_asin
  FROM m WHERE rating_number >= 50
)
SELECT b.rank, m.parent_asin, m.title, m.average_rating, m.images[1].large AS image
FROM board b JOIN m USING (parent_asin)
WHERE b.rank <= 10
