-- uses: expense_values
SELECT
    day, field AS rule,
    count(*) AS records,
    count(*) FILTER (fails) AS failed,
    count(*) FILTER (value IS NULL) AS failed_null,
    count(*) FILTER (failed_rules = field) AS failed_alone,
    count(DISTINCT file_key) FILTER (fails) AS files
FROM expense_values
GROUP BY ALL
