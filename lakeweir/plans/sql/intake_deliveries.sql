-- uses: routed_deliveries
SELECT
    object_key, event_time, source_id, status, dest_prefix,
    dest_prefix || if(allowed, '', regexp_replace(
        sha256(object_key || '@' || epoch_us(event_time)), '^(.{8})(.{4})(.{3})(.{3})(.{12}).*', '\1-\2-8\3-a\4-\5_'
    )) || name AS dest_key,
    CASE
        WHEN status = 'InvalidPath' THEN 'none'
        WHEN object_key NOT IN (SELECT object_key FROM lake_objects) THEN 'gone'
        WHEN event_time < max(event_time) OVER (PARTITION BY object_key) THEN 'gone'
        WHEN contains(object_key, 'PlaceHolder') THEN 'tagged'
        ELSE 'moved'
    END AS action
FROM routed_deliveries
