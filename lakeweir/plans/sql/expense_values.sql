-- One row per expense record and field, with whether the field's rule fails.
-- uses: judged_expenses
SELECT *, list_contains(string_split(failed_rules, ','), field) AS fails
FROM (SELECT * REPLACE (taxrecoverable::VARCHAR AS taxrecoverable) FROM judged_expenses)
UNPIVOT INCLUDE NULLS (value FOR field IN (
    cardprivatepan, cardtransactionid, category, createdat, currency, eventtype, expenseid, lastupdatedat,
    seller, state, taxrecoverable, time, total, totalwithouttax
))
