-- uses: silver_card_transactions
SELECT
    transaction_id, card, currency, spent_at, amount,
    (sum(amount) OVER (
        PARTITION BY card, currency, strftime(timezone('UTC', spent_at), '%Y-%m') ORDER BY spent_at, transaction_id
    ))::DECIMAL(28, 2) AS month_to_date,
    (sum(amount) OVER (
        PARTITION BY card, currency ORDER BY epoch_us(spent_at) RANGE 604799999999 PRECEDING
    ))::DECIMAL(28, 2) AS last_7_days
FROM silver_card_transactions
WHERE card IS NOT NULL
