-- uses: judged_expenses
WITH tested AS (
    SELECT *, concat_ws(
        ',',
        CASE WHEN route = 'valid' THEN 'good_records' END,
        CASE WHEN total LIKE '-%' THEN 'refunds' END,
        CASE WHEN currency <> 'EUR' THEN 'foreign_currency' END,
        CASE WHEN coalesce(cardtransactionid, '') = '' THEN 'no_card' END
    ) AS met
    FROM judged_expenses
)
SELECT unnest(string_split(if(met = '', 'default_group', met), ',')) AS route, file_key, line_no, expenseid, total
FROM tested
