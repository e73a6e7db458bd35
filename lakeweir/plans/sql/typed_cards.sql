-- The valid card records with real types.
-- uses: judged_cards
WITH typed AS (
    SELECT
        nullif(transactionid, '') AS transaction_id,
        nullif(cardprivatepan, '') AS card,
        nullif(trim(merchant, ' '), '') AS merchant,
        nullif(status, '') AS status,
        upper(nullif(trim(currency, ' '), '')) AS currency,
        try_cast(regexp_extract(amount, '^[^.\n]*([.][0-9]{0,3})?') AS DECIMAL(18, 2)) AS amount,
        CASE WHEN time NOT LIKE '0000%' AND time[12:13] < '24' AND time[18:19] < '60'
            THEN timezone('UTC', try_cast(time[1:19] || '.' || time[21:23] AS TIMESTAMP)) END AS spent_at,
        CASE WHEN lastupdatedat NOT LIKE '0000%' AND lastupdatedat[12:13] < '24' AND lastupdatedat[18:19] < '60'
            THEN timezone('UTC', try_cast(lastupdatedat[1:19] || '.' || lastupdatedat[21:23] AS TIMESTAMP)) END
            AS updated_at,
        delivered_at, file_key, line_no
    FROM judged_cards
    WHERE route = 'valid'
)
SELECT *, transaction_id IS NOT NULL AND spent_at IS NOT NULL AND updated_at IS NOT NULL AND amount IS NOT NULL
    AS usable
FROM typed
