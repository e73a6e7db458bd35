-- uses: judged_expenses, judged_cards, listed_objects
WITH mentions AS (
    SELECT file_key, route FROM judged_expenses
    UNION ALL SELECT file_key, route FROM judged_cards
    UNION ALL SELECT object_key, NULL FROM listed_objects WHERE zone = 'PendingValidations'
)
SELECT
    file_key, size,
    count(*) FILTER (route = 'valid') AS valid_records,
    count(*) FILTER (route = 'rejected') AS rejected_records,
    CASE
        WHEN size IS NULL THEN 'file_missing'
        WHEN count(route) = 0 THEN if(size = 0, 'empty_file', 'not_loaded')
        WHEN valid_records = 0 THEN 'all_rejected'
        WHEN rejected_records > 0 THEN 'some_rejected'
        ELSE 'clean'
    END AS finding
FROM mentions LEFT JOIN lake_objects ON object_key = file_key
GROUP BY file_key, size
