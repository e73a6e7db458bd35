-- uses: routed_writes, judged_lines
SELECT
    w.object_key, reason,
    count(line) AS lines,
    count(doc) AS json_lines,
    count(*) FILTER (failed_rules = '') AS valid_records,
    CASE
        WHEN lines = 0 THEN 'empty'
        WHEN json_lines = lines THEN 'json_lines'
        WHEN json_lines = 0 THEN 'not_json'
        ELSE 'mixed'
    END AS content_kind
FROM routed_writes w LEFT JOIN judged_lines l ON l.object_key = w.object_key AND l.origin = 'delivered'
WHERE w.origin = 'files' AND reason IS NOT NULL
GROUP BY w.object_key, reason
