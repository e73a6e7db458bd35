-- uses: expense_versions
SELECT expense_id, deleted, updated_at, state, currency, total,
    min(load_no) OVER (PARTITION BY expense_id) AS first_load, load_no AS last_load
FROM expense_versions
QUALIFY age = 1
