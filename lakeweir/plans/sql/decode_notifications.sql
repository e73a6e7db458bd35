-- uses: announced_objects
SELECT
    * EXCLUDE (received_at),
    's3://' || bucket || '/' || object_key AS uri,
    coalesce(contains(object_key, '/ArrivalHub/Delivered/'), false) AS in_landing_zone
FROM announced_objects
