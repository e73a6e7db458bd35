-- uses: judged_expenses
SELECT file_key, line_no, route, failed_rules, cardprivatepan, cardtransactionid, category, createdat, currency,
    eventtype, expenseid, lastupdatedat, seller, state, taxrecoverable, time, total, totalwithouttax
FROM judged_expenses
