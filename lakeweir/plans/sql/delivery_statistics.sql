-- uses: routed_deliveries, announced_objects
WITH measured AS (
    SELECT object_key, event_time, day, source_folder, status, max(size) AS size,
        floor((epoch_us(min(received_at)) - epoch_us(event_time)) / 1000)::BIGINT AS delay
    FROM routed_deliveries JOIN announced_objects USING (object_key, event_time)
    GROUP BY object_key, event_time, day, source_folder, status
)
SELECT
    day, source_folder AS source_id, status,
    count(*) AS deliveries,
    count(*) FILTER (contains(object_key, 'PlaceHolder')) AS placeholders,
    count(*) FILTER (size = 0) AS empty_files,
    coalesce(sum(size), 0)::BIGINT AS total_bytes,
    max(size) AS max_bytes,
    max(delay) AS max_delay_ms
FROM measured
GROUP BY ALL
