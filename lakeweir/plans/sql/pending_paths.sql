-- Every field of every pending line at any depth, without entering arrays.
-- uses: file_lines
WITH RECURSIVE walk AS (
    SELECT line_id, object_key, []::VARCHAR[] AS ancestors, NULL::VARCHAR AS path, 'OBJECT' AS type, doc AS value
    FROM file_lines
    WHERE origin = 'pending'
    UNION ALL
    SELECT line_id, object_key, list_append(ancestors, walk.path), concat_ws('.', walk.path, field.key),
        field.type, field.value
    FROM walk, json_each(walk.value) AS field
    WHERE walk.type = 'OBJECT'
)
SELECT * FROM walk WHERE path IS NOT NULL
