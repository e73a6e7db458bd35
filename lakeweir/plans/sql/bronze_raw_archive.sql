SELECT source_id, strftime(timezone('UTC', delivered_at), '%Y%m%d') AS dlv_dt, count(DISTINCT file_key) AS files,
    count(*) AS records, min(delivered_at) AS first_delivered_at, max(delivered_at) AS last_delivered_at
FROM (
    SELECT 'ExpenseApp' AS source_id, file_key, delivered_at FROM raw_expenses
    UNION ALL SELECT 'CardFeed', file_key, delivered_at FROM raw_card_transactions
)
GROUP BY ALL
