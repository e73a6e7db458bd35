-- uses: judged_expenses
SELECT
    if(route = 'valid', 'ValidatedData', 'RejectedData') AS dataset,
    CASE
        WHEN regexp_matches(time, '^\d{4}-\d\d-\d\d') AND time NOT LIKE '0000%'
            AND try_cast(time[:10] AS DATE) IS NOT NULL THEN replace(time[:10], '-', '')
        ELSE 'unknown'
    END AS txn_dt,
    count(*) AS records,
    count(*) FILTER (day >= DATE '2024-03-01') AS added_records
FROM judged_expenses
GROUP BY ALL
