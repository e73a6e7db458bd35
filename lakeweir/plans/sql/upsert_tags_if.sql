-- Replays the requests of every tag one by one.
-- uses: listed_tags
WITH RECURSIVE numbered AS (
    SELECT *, row_number() OVER (PARTITION BY object_key, tag_key ORDER BY requested_at, request_id) AS step
    FROM (SELECT DISTINCT * FROM tag_requests)
), replayed AS (
    SELECT object_key, tag_key, 0::BIGINT AS step, false AS applied, tag_value AS value_after
    FROM numbered JOIN lake_objects USING (object_key) LEFT JOIN listed_tags USING (object_key, tag_key)
    WHERE step = 1
    UNION ALL
    SELECT n.object_key, n.tag_key, n.step,
        coalesce(if_value, '') = '' OR if_value IS NOT DISTINCT FROM value_after AS applies,
        if(applies, new_value, value_after)
    FROM replayed r JOIN numbered n ON n.object_key = r.object_key AND n.tag_key = r.tag_key AND n.step = r.step + 1
)
SELECT request_id, object_key, tag_key,
    CASE WHEN applied THEN 'applied' WHEN NOT applied THEN 'skipped' ELSE 'no_object' END AS outcome, value_after
FROM numbered LEFT JOIN replayed USING (object_key, tag_key, step)
