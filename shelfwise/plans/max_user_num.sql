-- The largest user number in use, -1 when none.
SELECT coalesce(max(num), -1) AS max_num FROM users
