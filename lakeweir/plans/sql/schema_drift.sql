-- uses: line_fields
WITH typed AS (
    SELECT
        *,
        CASE
            WHEN type = 'VARCHAR' THEN 'string'
            WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(type)
        END AS json_type,
        CASE
            WHEN name = '_id' THEN 'object'
            WHEN name = 'taxrecoverable' THEN 'number'
            WHEN name IN (
                'cardprivatepan', 'cardtransactionid', 'category', 'createdat', 'currency', 'eventtype',
                'expenseid', 'lastupdatedat', 'seller', 'state', 'time', 'total', 'totalwithouttax'
            ) THEN 'string'
        END AS declared
    FROM line_fields
    WHERE origin = 'pending'
)
SELECT
    name AS field, json_type, count(*) AS records, count(DISTINCT object_key) AS files,
    min(last_modified) AS first_seen, max(last_modified) AS last_seen,
    CASE
        WHEN declared IS NULL THEN 'undeclared' WHEN json_type IN (declared, 'null') THEN 'ok' ELSE 'wrong_type'
    END AS finding
FROM typed
GROUP BY ALL
