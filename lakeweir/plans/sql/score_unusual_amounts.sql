-- uses: silver_expenses
WITH sized AS (
    SELECT *, ln(abs(total)) AS x, spent_at < TIMESTAMPTZ '2024-03-01 00:00:00+00' AS trains
    FROM silver_expenses
    WHERE total <> 0
), limits AS (
    SELECT currency, category, count(*) AS n, n >= 10 AND count(DISTINCT abs(total)) > 1 AS informative,
        if(informative, exp(avg(x) - 3 * stddev_samp(x)), NULL) AS usual_low,
        if(informative, exp(avg(x) + 3 * stddev_samp(x)), NULL) AS usual_high
    FROM sized
    WHERE trains
    GROUP BY currency, category
)
SELECT expense_id, e.currency, e.category, total, coalesce(n, 0) AS training_rows, usual_low, usual_high,
    coalesce(abs(total) < usual_low OR abs(total) > usual_high, false) AS unusual
FROM sized e
LEFT JOIN limits l ON e.currency IS NOT DISTINCT FROM l.currency AND e.category IS NOT DISTINCT FROM l.category
WHERE NOT trains
