-- Each card record with the rules it fails.
SELECT
    *,
    concat_ws(
        ',',
        CASE WHEN regexp_full_match(amount, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\n?') IS NOT TRUE
            THEN 'amount' END,
        CASE WHEN cardprivatepan IS NULL THEN 'cardprivatepan' END,
        CASE WHEN currency IS NULL THEN 'currency' END,
        CASE WHEN regexp_full_match(
            lastupdatedat, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}.[0-9]{3}Z\n?'
        ) IS NOT TRUE THEN 'lastupdatedat' END,
        CASE WHEN merchant IS NULL THEN 'merchant' END,
        CASE WHEN status IS NULL THEN 'status' END,
        CASE WHEN regexp_full_match(
            time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}.[0-9]{3}Z\n?'
        ) IS NOT TRUE THEN 'time' END,
        CASE WHEN transactionid IS NULL THEN 'transactionid' END
    ) AS failed_rules,
    if(failed_rules = '', 'valid', 'rejected') AS route
FROM raw_card_transactions
