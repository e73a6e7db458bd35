-- Each expense record with the rules it fails.
SELECT
    *,
    timezone('UTC', delivered_at)::DATE AS day,
    concat_ws(
        ',',
        CASE WHEN cardprivatepan IS NULL THEN 'cardprivatepan' END,
        CASE WHEN cardtransactionid IS NULL THEN 'cardtransactionid' END,
        CASE WHEN category IS NULL THEN 'category' END,
        CASE WHEN regexp_full_match(
            createdat, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}.[0-9]{3}Z\n?'
        ) IS NOT TRUE THEN 'createdat' END,
        CASE WHEN currency IS NULL THEN 'currency' END,
        CASE WHEN eventtype IS NULL THEN 'eventtype' END,
        CASE WHEN expenseid IS NULL THEN 'expenseid' END,
        CASE WHEN regexp_full_match(
            lastupdatedat, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}.[0-9]{3}Z\n?'
        ) IS NOT TRUE THEN 'lastupdatedat' END,
        CASE WHEN seller IS NULL THEN 'seller' END,
        CASE WHEN state IS NULL THEN 'state' END,
        CASE WHEN (taxrecoverable BETWEEN 0 AND 1) IS NOT TRUE THEN 'taxrecoverable' END,
        CASE WHEN regexp_full_match(
            time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}.[0-9]{3}Z\n?'
        ) IS NOT TRUE THEN 'time' END,
        CASE WHEN regexp_full_match(total, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\n?') IS NOT TRUE
            THEN 'total' END,
        CASE WHEN regexp_full_match(totalwithouttax, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\n?') IS NOT TRUE
            THEN 'totalwithouttax' END
    ) AS failed_rules,
    if(failed_rules = '', 'valid', 'rejected') AS route
FROM raw_expenses
