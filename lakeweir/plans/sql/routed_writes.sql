-- The intake decision for every write to the landing zone, by the table that shows it.
-- uses: announced_objects
WITH writes AS (
    SELECT DISTINCT 'messages' AS origin, object_key, event_time FROM announced_objects
    UNION ALL SELECT 'listing', object_key, last_modified FROM lake_objects
    UNION ALL SELECT 'files', object_key, last_modified FROM delivered_files
), judged AS (
    SELECT
        *,
        string_split(object_key, '/') AS segments,
        array_to_string(segments[:-4], '/') AS root,
        segments[-2] AS source_id,
        segments[-1] AS name,
        string_split(object_key, '/')[-2] IN (SELECT source_id FROM allowed_sources) AS allowed
    FROM writes
    WHERE contains(object_key, '/ArrivalHub/Delivered/')
), aimed AS (
    SELECT
        *,
        if(allowed, source_id, 'Unknown') AS source_folder,
        if(allowed AND object_key LIKE '%.json', 'PendingSelection', 'Rejected') AS target_zone,
        root || '/' || target_zone || '/' || source_folder || '/'
            || strftime(timezone('UTC', event_time), '%Y%m%d_%H%M%S_') AS target,
        contains(target, '/ArrivalHub/Delivered/') AS invalid
    FROM judged
)
SELECT
    origin, object_key, event_time, root, source_id, name, allowed, source_folder,
    timezone('UTC', event_time)::DATE AS day,
    if(invalid, 'InvalidPath', target_zone) AS status,
    if(invalid, NULL, target) AS dest_prefix,
    CASE
        WHEN invalid THEN 'invalid_path'
        WHEN NOT allowed THEN 'unknown_source'
        WHEN target_zone = 'Rejected' THEN 'bad_extension'
    END AS reason,
    NOT invalid AND NOT contains(object_key, 'PlaceHolder') AS to_move
FROM aimed
