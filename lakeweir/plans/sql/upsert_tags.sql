-- uses: listed_tags
WITH winners AS (
    SELECT *
    FROM tag_requests
    WHERE coalesce(if_value, '') = '' AND object_key IN (SELECT object_key FROM lake_objects)
    QUALIFY row_number() OVER (PARTITION BY object_key, tag_key ORDER BY requested_at DESC, request_id DESC) = 1
)
SELECT
    object_key, tag_key, coalesce(new_value, t.tag_value) AS tag_value,
    CASE
        WHEN t.object_key IS NULL THEN 'added'
        WHEN new_value IS NOT NULL AND new_value IS DISTINCT FROM t.tag_value THEN 'replaced'
        ELSE 'kept'
    END AS change
FROM listed_tags t FULL JOIN winners USING (object_key, tag_key)
