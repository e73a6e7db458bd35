-- uses: judged_expenses
WITH requests AS (
    SELECT expenseid, count(*) AS rejected_records, min(delivered_at) AS first_rejected_at,
        max(delivered_at) AS last_rejected_at,
        array_to_string(list_sort(list_distinct(flatten(list(string_split(failed_rules, ','))))), ',') AS failed_rules
    FROM judged_expenses
    WHERE route = 'rejected' AND expenseid <> ''
    GROUP BY expenseid
)
SELECT r.*, min(e.delivered_at) AS fixed_at, if(min(e.delivered_at) IS NULL, 'open', 'fixed') AS status
FROM requests r
LEFT JOIN judged_expenses e ON e.expenseid = r.expenseid AND e.route = 'valid' AND e.delivered_at > last_rejected_at
GROUP BY ALL
