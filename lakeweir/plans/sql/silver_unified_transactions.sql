-- uses: silver_expenses, silver_card_transactions
SELECT
    expense_id,
    transaction_id,
    CASE
        WHEN expense_id IS NULL THEN 'card_only'
        WHEN e.transaction_id IS NULL THEN 'expense_only'
        WHEN c.transaction_id IS NULL THEN 'card_missing'
        WHEN e.currency IS NOT DISTINCT FROM c.currency AND e.total = c.amount THEN 'matched'
        ELSE 'mismatch'
    END AS link,
    if(expense_id IS NULL, c.card, e.card) AS card,
    if(expense_id IS NULL, c.spent_at, e.spent_at) AS spent_at,
    if(expense_id IS NULL, c.currency, e.currency) AS currency,
    category,
    if(expense_id IS NULL, c.merchant, e.seller) AS seller,
    if(expense_id IS NULL, c.amount, e.total) AS amount,
    c.amount AS card_amount
FROM silver_expenses e FULL JOIN silver_card_transactions c USING (transaction_id)
