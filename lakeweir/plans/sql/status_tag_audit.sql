-- uses: listed_objects
SELECT
    o.object_key, zone, process_status,
    CASE
        WHEN zone = 'PendingSelection' AND twin.etag = o.etag THEN 'copied_not_deleted'
        WHEN zone <> 'Delivered' AND process_status IS NULL THEN 'tag_missing'
        WHEN zone = 'Delivered' AND process_status IN ('PendingSelection', 'Rejected') THEN 'tag_ahead'
        WHEN zone = 'PendingSelection' AND process_status = 'PendingValidations' THEN 'tag_ahead'
        WHEN process_status IS DISTINCT FROM nullif(zone, 'Delivered') THEN 'tag_wrong'
    END AS finding
FROM listed_objects o
LEFT JOIN lake_objects twin
    ON twin.object_key = regexp_replace(o.object_key, '/PendingSelection/', '/PendingValidations/')
WHERE zone IS NOT NULL AND NOT contains(o.object_key, 'PlaceHolder') AND finding IS NOT NULL
