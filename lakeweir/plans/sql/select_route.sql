SELECT * EXCLUDE (_id) FROM raw_expenses WHERE total LIKE '-%'
