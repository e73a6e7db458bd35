-- uses: silver_expenses
SELECT
    strftime(timezone('UTC', spent_at), '%Y-%m') AS month, currency, category,
    count(*) AS expenses,
    sum(total)::DECIMAL(28, 2) AS gross,
    sum(total_without_tax)::DECIMAL(28, 2) AS net,
    sum(paid)::DECIMAL(28, 2) AS tax,
    sum((tax_share::VARCHAR::DECIMAL(5, 4) * paid)::DECIMAL(28, 2))::DECIMAL(28, 2) AS recoverable_tax
FROM (SELECT *, total::DECIMAL(28, 2) - total_without_tax AS paid FROM silver_expenses)
GROUP BY ALL
