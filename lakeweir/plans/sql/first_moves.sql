-- The first request that would really move each key.
SELECT *
FROM move_requests
WHERE key_from <> key_to
QUALIFY row_number() OVER (PARTITION BY key_from ORDER BY requested_at, request_id) = 1
