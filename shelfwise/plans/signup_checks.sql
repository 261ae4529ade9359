-- Whether each chosen signup name is already a user_id.
SELECT request_id, value,
       CASE WHEN value IS NULL THEN NULL
            ELSE EXISTS (SELECT 1 FROM users u WHERE u.user_id = a.value) END AS taken
FROM app_requests a
WHERE kind = 'signup'
