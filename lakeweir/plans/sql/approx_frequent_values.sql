-- uses: expense_values
SELECT field, value, count(*) AS records
FROM expense_values
WHERE field IN ('cardprivatepan', 'cardtransactionid', 'seller') AND value IS NOT NULL
GROUP BY ALL
HAVING 200 * count(*) >= (SELECT count(*) FROM raw_expenses)
