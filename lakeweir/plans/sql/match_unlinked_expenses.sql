-- uses: silver_expenses, silver_card_transactions
WITH pairs AS (
    SELECT e.expense_id, c.transaction_id, epoch_ms(c.spent_at) - epoch_ms(e.spent_at) AS gap_ms
    FROM silver_expenses e
    LEFT JOIN (SELECT * FROM silver_card_transactions ANTI JOIN silver_expenses USING (transaction_id)) c
        ON c.card = e.card AND c.currency = e.currency AND c.amount = e.total
        AND abs(epoch_ms(c.spent_at) - epoch_ms(e.spent_at)) <= 72 * 3600 * 1000
    WHERE e.transaction_id IS NULL AND e.card IS NOT NULL
)
SELECT expense_id, count(transaction_id) OVER (PARTITION BY expense_id) AS candidates, transaction_id, gap_ms
FROM pairs
QUALIFY row_number() OVER (PARTITION BY expense_id ORDER BY abs(gap_ms), transaction_id) = 1
