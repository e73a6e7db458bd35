-- uses: judged_cards
SELECT file_key, line_no, route, failed_rules, transactionid, cardprivatepan, merchant, status, currency,
    amount, time, lastupdatedat
FROM judged_cards
