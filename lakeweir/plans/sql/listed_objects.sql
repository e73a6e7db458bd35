-- The listing with the parts of each key, the staging zone of each file that is in one, and the status tag.
SELECT
    *,
    string_split(object_key, '/')[-2] AS source_id,
    string_split(object_key, '/')[-1] AS name,
    CASE WHEN object_key NOT LIKE '%/' THEN nullif(
        regexp_extract(object_key, '^DataLakeV1/ArrivalHub/(Delivered|PendingSelection|PendingValidations)/', 1), ''
    ) END AS zone,
    list_filter(tags, lambda tag: tag.key = 'ProcessStatus')[1].value AS process_status
FROM lake_objects
