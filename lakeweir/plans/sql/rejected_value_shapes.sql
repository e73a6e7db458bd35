-- uses: expense_values
SELECT field AS rule, regexp_replace(regexp_replace(value, '[A-Za-z]+', 'a', 'g'), '[0-9]+', '9', 'g') AS shape,
    count(*) AS records, min(value) AS example, min(delivered_at) AS first_seen, max(delivered_at) AS last_seen
FROM expense_values
WHERE fails AND value IS NOT NULL AND field <> 'taxrecoverable'
GROUP BY ALL
