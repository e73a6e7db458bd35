-- uses: judged_expenses
SELECT * EXCLUDE (_id, day, route, failed_rules) FROM judged_expenses WHERE route = 'valid'
