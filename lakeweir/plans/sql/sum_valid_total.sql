-- uses: judged_expenses
SELECT fsum(rtrim(total, chr(10))::DOUBLE) AS sum_total_amt, count(*) AS valid_records
FROM judged_expenses
WHERE route = 'valid'
