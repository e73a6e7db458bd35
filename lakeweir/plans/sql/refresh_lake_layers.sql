-- uses: silver_expense_history, gold_global_report, gold_recoverable_tax
SELECT 'bronze.raw_expenseapp' AS table_name, count(*) AS records FROM raw_expenses
UNION ALL SELECT 'bronze.raw_cardfeed', count(*) FROM raw_card_transactions
UNION ALL SELECT 'bronze.validated_data', count(*) FROM judged_expenses WHERE route = 'valid'
UNION ALL SELECT 'bronze.rejected_data', count(*) FROM judged_expenses WHERE route = 'rejected'
UNION ALL SELECT 'silver.expense_versions', count(*) FROM expense_versions
UNION ALL SELECT 'silver.expense_history', count(*) FROM silver_expense_history
UNION ALL SELECT 'silver.expense_app', count(*) FROM silver_expenses
UNION ALL SELECT 'silver.card_feed', count(*) FROM silver_card_transactions
UNION ALL SELECT 'silver.unified', count(*) FROM silver_unified_transactions
UNION ALL SELECT 'silver.rejected', count(reject_reason) + (SELECT count(*) FROM typed_cards WHERE NOT usable)
    FROM silver_standardize
UNION ALL SELECT 'gold.recoverable_tax', count(*) FROM gold_recoverable_tax
UNION ALL SELECT 'gold.global_report', count(*) FROM gold_global_report
