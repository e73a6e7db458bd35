SELECT
    coalesce(nullif(list_filter(tags, lambda tag: tag.key = 'Org')[1].value, ''), 'untagged') AS org,
    coalesce(nullif(list_filter(tags, lambda tag: tag.key = 'CC')[1].value, ''), 'untagged') AS cost_center,
    coalesce(nullif(list_filter(tags, lambda tag: tag.key = 'App')[1].value, ''), 'untagged') AS app,
    coalesce(nullif(list_filter(tags, lambda tag: tag.key = 'Env')[1].value, ''), 'untagged') AS env,
    storage_class,
    count(*) AS objects,
    sum(size)::BIGINT AS total_bytes,
    sum(size) / nullif(sum(sum(size)) OVER (), 0) AS byte_share
FROM lake_objects
GROUP BY org, cost_center, app, env, storage_class
