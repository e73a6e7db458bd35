-- uses: silver_unified_transactions
SELECT
    CASE grouping(month, category) WHEN 0 THEN 'category' WHEN 1 THEN 'month' ELSE 'currency' END AS level,
    currency, month, category,
    count(*) AS transactions,
    sum(amount)::DECIMAL(28, 2) AS total_amount,
    coalesce(sum(amount) FILTER (link = 'card_only'), 0)::DECIMAL(28, 2) AS unclaimed_amount,
    count(*) FILTER (link = 'mismatch') AS mismatches,
    count(DISTINCT card) AS cards
FROM (SELECT *, strftime(timezone('UTC', spent_at), '%Y-%m') AS month FROM silver_unified_transactions)
GROUP BY currency, ROLLUP (month, category)
