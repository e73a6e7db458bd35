-- uses: listed_objects
SELECT
    object_key,
    source_id,
    CASE
        WHEN object_key NOT LIKE '%.json' OR NOT allowed THEN 'ignored'
        WHEN contains(object_key, 'PlaceHolder') THEN 'tagged'
        ELSE 'moved'
    END AS action,
    if(action = 'moved', 'DataLakeV1/ArrivalHub/PendingValidations/' || source_id || '/' || name, object_key)
        AS final_key,
    if(action = 'ignored', process_status, 'PendingValidations') AS process_status
FROM (SELECT *, source_id IN (SELECT source_id FROM allowed_sources) AS allowed FROM listed_objects)
WHERE zone = 'PendingSelection' AND last_modified <= TIMESTAMPTZ '2024-03-31 23:58:00+00'
