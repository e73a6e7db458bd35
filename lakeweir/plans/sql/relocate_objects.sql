-- uses: listed_objects, first_moves
SELECT coalesce(key_to, o.object_key) AS object_key, key_from AS previous_key, size, etag, process_status
FROM listed_objects o LEFT JOIN first_moves ON key_from = o.object_key
QUALIFY row_number() OVER (
    PARTITION BY coalesce(key_to, o.object_key) ORDER BY requested_at DESC NULLS LAST, request_id DESC
) = 1
