-- uses: silver_expenses, judged_expenses, listed_objects
WITH staying AS (
    SELECT object_key FROM listed_objects WHERE process_status IS DISTINCT FROM 'Rejected'
), afterwards AS (
    SELECT expense_id, card, transaction_id, state, seller, category, currency, updated_at, spent_at, total,
        total_without_tax, tax_share
    FROM expense_versions
    WHERE file_key IN (FROM staying)
    QUALIFY age = min(age) OVER (PARTITION BY expense_id) AND NOT deleted
), counts AS (
    SELECT expenseid AS expense_id,
        count(*) FILTER (file_key NOT IN (FROM staying)) AS withdrawn_records,
        count(*) FILTER (file_key IN (FROM staying)) AS remaining_records
    FROM judged_expenses
    WHERE route = 'valid'
    GROUP BY expenseid
)
SELECT
    expense_id,
    CASE
        WHEN later.expense_id IS NULL THEN 'removed'
        WHEN earlier.expense_id IS NULL THEN 'restored'
        WHEN earlier IS DISTINCT FROM later THEN 'reverted'
        ELSE 'kept'
    END AS change,
    withdrawn_records, remaining_records, later.updated_at, later.state, later.currency, later.total
FROM silver_expenses AS earlier FULL JOIN afterwards AS later USING (expense_id) JOIN counts USING (expense_id)
