-- uses: listed_objects
SELECT
    object_key,
    strftime(clock, '%Y%m%d_') || name AS date_name,
    strftime(clock, '%H%M%S_') || name AS time_name,
    strftime(clock, '%Y%m%d_%H%M%S_') || name AS stamped_name,
    strftime(clock, '%Y%m%d#%H%M%S#') || regexp_replace(
        sha256(object_key || '@' || epoch_us(clock)), '^(.{8})(.{4})(.{3})(.{3})(.{12}).*', '\1-\2-8\3-a\4-\5#'
    ) || name AS unique_name
FROM (SELECT *, timezone('UTC', last_modified) AS clock FROM listed_objects)
WHERE object_key NOT LIKE '%/'
