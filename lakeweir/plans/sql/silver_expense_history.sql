-- uses: expense_versions
WITH moments AS (
    SELECT *, (deleted, state, category, currency, total) AS tracked
    FROM expense_versions
    QUALIFY age = min(age) OVER (PARTITION BY expense_id, updated_at)
), starts AS (
    SELECT * FROM moments
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY expense_id ORDER BY updated_at)
)
SELECT expense_id, (row_number() OVER in_time)::INTEGER AS version_no, updated_at AS valid_from,
    lead(updated_at) OVER in_time AS valid_to, deleted, state, category, currency, total
FROM starts
WINDOW in_time AS (PARTITION BY expense_id ORDER BY updated_at)
