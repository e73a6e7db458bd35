-- uses: listed_objects
SELECT object_key, source_id, size,
    first_value(object_key) OVER (PARTITION BY source_id, etag, size ORDER BY last_modified, object_key)
        AS original_key,
    count(*) OVER (PARTITION BY source_id, etag, size) AS copies
FROM listed_objects
WHERE zone IS NOT NULL AND size > 0 AND etag IS NOT NULL
QUALIFY object_key <> original_key
