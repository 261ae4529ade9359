-- Registered users without a factor vector, with their review row counts.
SELECT u.user_id, u.num,
       (SELECT count(*) FROM reviews r WHERE r.user_id = u.user_id) AS review_rows
FROM users u
WHERE NOT EXISTS (SELECT 1 FROM user_factors f WHERE f.id = u.num)
