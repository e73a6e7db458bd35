WITH beneath AS (
    SELECT *, unnest(range(1, len(segments))) AS depth, object_key NOT LIKE '%/' AS is_file
    FROM (SELECT *, string_split(object_key, '/') AS segments FROM lake_objects)
)
SELECT
    array_to_string(segments[:depth], '/') || '/' AS folder,
    depth::INTEGER AS depth,
    count(*) FILTER (is_file) AS files,
    count(*) FILTER (is_file AND len(segments) = depth + 1) AS direct_files,
    count(*) FILTER (is_file AND size < 1048576) AS small_files,
    coalesce(sum(size) FILTER (is_file), 0)::BIGINT AS total_bytes,
    max(last_modified) FILTER (is_file) AS newest
FROM beneath
GROUP BY ALL
