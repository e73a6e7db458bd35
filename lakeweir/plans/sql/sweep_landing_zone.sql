-- uses: routed_writes, announced_objects
WITH announced AS (SELECT object_key, max(event_time) AS last_event_time FROM announced_objects GROUP BY ALL)
SELECT
    object_key, status, dest_prefix, last_event_time,
    CASE
        WHEN last_event_time IS NULL THEN 'never_notified'
        WHEN len(list_filter(tags, lambda tag: tag.key = 'ProcessStatus')) > 0 THEN 'move_unfinished'
        ELSE 'not_processed'
    END AS cause
FROM routed_writes JOIN lake_objects USING (object_key) LEFT JOIN announced USING (object_key)
WHERE origin = 'listing' AND NOT contains(object_key, 'PlaceHolder') AND object_key NOT LIKE '%/'
    AND last_modified <= TIMESTAMPTZ '2024-03-31 23:55:00+00'
