-- uses: judged_expenses
WITH typed AS (
    SELECT
        file_key, line_no, delivered_at,
        nullif(expenseid, '') AS expense_id,
        nullif(cardprivatepan, '') AS card,
        nullif(cardtransactionid, '') AS transaction_id,
        nullif(eventtype, '') AS event_type,
        nullif(state, '') AS state,
        nullif(trim(seller, ' '), '') AS seller,
        lower(nullif(trim(category, ' '), '')) AS category,
        upper(nullif(trim(currency, ' '), '')) AS currency,
        CASE WHEN createdat NOT LIKE '0000%' AND createdat[12:13] < '24' AND createdat[18:19] < '60'
            THEN timezone('UTC', try_cast(createdat[1:19] || '.' || createdat[21:23] AS TIMESTAMP)) END AS created_at,
        CASE WHEN lastupdatedat NOT LIKE '0000%' AND lastupdatedat[12:13] < '24' AND lastupdatedat[18:19] < '60'
            THEN timezone('UTC', try_cast(lastupdatedat[1:19] || '.' || lastupdatedat[21:23] AS TIMESTAMP)) END
            AS updated_at,
        CASE WHEN time NOT LIKE '0000%' AND time[12:13] < '24' AND time[18:19] < '60'
            THEN timezone('UTC', try_cast(time[1:19] || '.' || time[21:23] AS TIMESTAMP)) END AS spent_at,
        try_cast(regexp_extract(total, '^[^.\n]*([.][0-9]{0,3})?') AS DECIMAL(18, 2)) AS total,
        try_cast(regexp_extract(totalwithouttax, '^[^.\n]*([.][0-9]{0,3})?') AS DECIMAL(18, 2)) AS total_without_tax,
        taxrecoverable AS tax_share
    FROM judged_expenses
    WHERE route = 'valid'
)
SELECT *, CASE
    WHEN expense_id IS NULL THEN 'no_id'
    WHEN created_at IS NULL OR updated_at IS NULL OR spent_at IS NULL THEN 'bad_time'
    WHEN total IS NULL OR total_without_tax IS NULL THEN 'bad_amount'
END AS reject_reason
FROM typed
