-- Every line of the pending and the delivered files that is not blank; "doc" is null for a corrupt one.
WITH files AS (
    SELECT 'pending' AS origin, * FROM pending_files UNION ALL SELECT 'delivered', * FROM delivered_files
), lines AS (
    SELECT origin, object_key, last_modified, unnest(regexp_split_to_array(content, '\r\n|\r|\n')) AS line
    FROM files
)
SELECT
    *,
    row_number() OVER () AS line_id,
    1 + (last_modified >= TIMESTAMPTZ '2024-02-01 00:00:00+00')::INTEGER
        + (last_modified >= TIMESTAMPTZ '2024-03-01 00:00:00+00')::INTEGER AS wave,
    CASE WHEN json_valid(line) AND regexp_matches(line, '^[ \t]*\{') THEN line::JSON END AS doc
FROM lines
WHERE regexp_matches(line, '[^ \t]')
