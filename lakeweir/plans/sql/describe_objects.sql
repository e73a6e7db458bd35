-- uses: listed_objects
SELECT
    object_key,
    len(segments) < 4 AS bad_path,
    if(bad_path, NULL, array_to_string(segments[:-4], '/')) AS root,
    if(bad_path, NULL, segments[-3]) AS zone,
    if(bad_path, NULL, segments[-2]) AS source_id,
    if(bad_path, NULL, segments[-1]) AS name,
    object_key LIKE '%.json' AS is_json,
    contains(object_key, 'PlaceHolder') AS is_placeholder,
    process_status
FROM (SELECT object_key, process_status, string_split(object_key, '/') AS segments FROM listed_objects)
