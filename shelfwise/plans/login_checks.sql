-- Whether each typed login number is a registered user's num.
WITH l AS (
  SELECT request_id,
         CASE WHEN regexp_matches(trim(value), '^[+-]?[0-9]+$')
              THEN TRY_CAST(trim(value) AS BIGINT) END AS num
  FROM app_requests WHERE kind = 'login'
)
SELECT request_id, num, num IN (SELECT num FROM users) AND num IS NOT NULL AS ok
FROM l
