-- uses: judged_expenses
SELECT * EXCLUDE (_id, day, route) FROM judged_expenses WHERE route = 'rejected'
