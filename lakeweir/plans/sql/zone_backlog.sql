-- uses: listed_objects
SELECT
    zone, source_id,
    CASE
        WHEN contains(object_key, 'PlaceHolder') THEN 'placeholder'
        WHEN NOT allowed THEN 'unknown_source'
        WHEN object_key NOT LIKE '%.json' THEN 'bad_extension'
        ELSE 'none'
    END AS blocker,
    count(*) AS files,
    sum(size)::BIGINT AS total_bytes,
    min(last_modified) AS oldest,
    count(*) FILTER (last_modified < TIMESTAMPTZ '2024-03-31 00:00:00+00') AS over_1_day,
    count(*) FILTER (last_modified < TIMESTAMPTZ '2024-03-02 00:00:00+00') AS over_30_days
FROM (SELECT *, source_id IN (SELECT source_id FROM allowed_sources) AS allowed FROM listed_objects)
WHERE zone IS NOT NULL AND last_modified <= TIMESTAMPTZ '2024-04-01 00:00:00+00'
GROUP BY ALL
