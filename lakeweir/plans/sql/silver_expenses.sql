-- uses: expense_versions
SELECT expense_id, card, transaction_id, state, seller, category, currency, updated_at, spent_at, total,
    total_without_tax, tax_share
FROM expense_versions
WHERE age = 1 AND NOT deleted
