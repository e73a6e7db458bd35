SELECT
    object_key, size, array_to_string(missing, ',') AS missing_tags,
    array_to_string(list_filter(missing, lambda name: len(list_filter(tags, lambda tag:
        tag.key <> name AND lower(tag.key) = lower(name) AND regexp_full_match(tag.key, '[A-Za-z]+')
    )) > 0), ',') AS miscased_tags
FROM (
    SELECT *, list_filter(['App', 'CC', 'Env', 'Org'], lambda name:
        coalesce(list_filter(tags, lambda tag: tag.key = name)[1].value, '') = '') AS missing
    FROM lake_objects
)
WHERE len(missing) > 0
