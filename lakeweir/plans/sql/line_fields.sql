-- The top-level fields of each line as text. DuckDB rewrites fractions, so those are taken from the line.
-- uses: file_lines
SELECT
    line_id, origin, object_key, last_modified, wave, field.key AS name, field.type AS type,
    CASE
        WHEN field.type = 'DOUBLE'
            THEN regexp_extract(line, '"' || regexp_escape(field.key) || '"\s*:\s*([-+.0-9eE]+)', 1)
        ELSE field.value ->> '$'
    END AS text
FROM file_lines, json_each(doc) AS field
