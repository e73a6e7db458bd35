-- uses: expense_values
WITH counted AS (
    SELECT route, field, value, count(value) OVER (PARTITION BY route, field, value) AS frequency
    FROM expense_values
    WHERE field <> 'taxrecoverable'
)
SELECT
    route, field,
    count(*) AS records,
    count(*) FILTER (value IS NULL) AS nulls,
    count(*) FILTER (value = '') AS empties,
    count(DISTINCT value) AS distinct_values,
    max(length(value))::INTEGER AS max_length,
    first(value ORDER BY frequency DESC, value) AS top_value,
    max(frequency) AS top_count
FROM counted
GROUP BY ALL
