-- The usable records, numbered from each expense's newest version back.
-- uses: silver_standardize
SELECT
    *,
    event_type IS NOT DISTINCT FROM 'DELETED' AS deleted,
    1 + (delivered_at >= TIMESTAMPTZ '2024-02-01 00:00:00+00')::INTEGER
        + (delivered_at >= TIMESTAMPTZ '2024-03-01 00:00:00+00')::INTEGER AS load_no,
    row_number() OVER (
        PARTITION BY expense_id ORDER BY updated_at DESC, delivered_at DESC, file_key DESC, line_no DESC
    ) AS age
FROM silver_standardize
WHERE reject_reason IS NULL
