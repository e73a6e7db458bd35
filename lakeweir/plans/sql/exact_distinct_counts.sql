-- What the distinct-count sketches estimate.
-- uses: judged_expenses
SELECT
    period,
    count(*) AS records,
    count(DISTINCT nullif(expenseid, '')) AS expenses,
    count(DISTINCT nullif(cardprivatepan, '')) AS cards,
    count(DISTINCT nullif(seller, '')) AS sellers
FROM judged_expenses, unnest([day::VARCHAR, strftime(day, '%Y-%m'), 'all']) AS periods(period)
WHERE route = 'valid'
GROUP BY period
