-- One validity summary row per id dictionary.
WITH s AS (
  SELECT 'users' AS dictionary, count(*) AS row_count, count(DISTINCT user_id) AS distinct_keys,
         count(DISTINCT num) AS distinct_nums, count(*) FILTER (WHERE user_id IS NULL) AS null_keys,
         count(*) FILTER (WHERE num IS NULL) AS null_nums, min(num) AS min_num, max(num) AS max_num
  FROM users
  UNION ALL
  SELECT 'products', count(*), count(DISTINCT parent_asin), count(DISTINCT num),
         count(*) FILTER (WHERE parent_asin IS NULL), count(*) FILTER (WHERE num IS NULL),
         min(num), max(num)
  FROM products
)
SELECT *, coalesce(null_keys = 0 AND null_nums = 0 AND distinct_keys = row_count
                   AND distinct_nums = row_count AND min_num >= 0 AND max_num < 2147483648,
                   false) AS valid
FROM s
