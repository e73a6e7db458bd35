-- The first entry of each tag of each object.
SELECT object_key, tag.key AS tag_key, tag.value AS tag_value
FROM (SELECT object_key, unnest(tags) AS tag, generate_subscripts(tags, 1) AS place FROM lake_objects)
WHERE tag.key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY object_key, tag.key ORDER BY place) = 1
