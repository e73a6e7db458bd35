SELECT object_key, strftime(timezone('UTC', last_modified), '%Y-%m-%dT%H:%M:%S.%gZ') AS last_modified_iso,
    size, storage_class
FROM lake_objects
WHERE starts_with(object_key, 'DataLakeV1/ArrivalHub/') AND object_key NOT LIKE '%/'
    AND last_modified <= TIMESTAMPTZ '2024-03-31 23:55:00+00'
