-- uses: silver_expense_history
SELECT *
FROM silver_expense_history
WHERE valid_from <= TIMESTAMPTZ '2024-02-15 12:00:00+00'
    AND (valid_to IS NULL OR valid_to > TIMESTAMPTZ '2024-02-15 12:00:00+00')
