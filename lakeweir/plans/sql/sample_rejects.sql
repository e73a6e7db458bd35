-- uses: judged_expenses
SELECT
    rule,
    (row_number() OVER (PARTITION BY rule ORDER BY sha256(file_key || ':' || line_no), file_key, line_no))::INTEGER
        AS sample_no,
    file_key, line_no, expenseid, failed_rules
FROM (SELECT *, unnest(string_split(failed_rules, ',')) AS rule FROM judged_expenses WHERE route = 'rejected')
QUALIFY sample_no <= 20
