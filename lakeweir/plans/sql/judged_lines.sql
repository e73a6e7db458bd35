-- Each line as an expense record with the rules it fails.
-- uses: file_lines, line_fields
WITH fields AS (
    SELECT
        line_id,
        max(text) FILTER (name = 'cardprivatepan') AS cardprivatepan,
        max(text) FILTER (name = 'cardtransactionid') AS cardtransactionid,
        max(text) FILTER (name = 'category') AS category,
        max(text) FILTER (name = 'createdat') AS createdat,
        max(text) FILTER (name = 'currency') AS currency,
        max(text) FILTER (name = 'eventtype') AS eventtype,
        max(text) FILTER (name = 'expenseid') AS expenseid,
        max(text) FILTER (name = 'lastupdatedat') AS lastupdatedat,
        max(text) FILTER (name = 'seller') AS seller,
        max(text) FILTER (name = 'state') AS state,
        max(text) FILTER (name = 'time') AS time,
        max(text) FILTER (name = 'total') AS total,
        max(text) FILTER (name = 'totalwithouttax') AS totalwithouttax,
        max(text) FILTER (name = 'costcenter') AS costcenter,
        max(CASE
            WHEN type = 'BOOLEAN' THEN (text = 'true')::DOUBLE
            WHEN type <> 'VARCHAR' THEN try_cast(text AS DOUBLE)
        END) FILTER (name = 'taxrecoverable') AS taxrecoverable
    FROM line_fields
    GROUP BY line_id
)
SELECT
    *,
    if(doc IS NULL, line, NULL) AS corrupt_line,
    if(doc IS NULL, 'corrupt', concat_ws(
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
    )) AS failed_rules
FROM file_lines LEFT JOIN fields USING (line_id)
