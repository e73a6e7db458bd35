-- uses: typed_cards
SELECT * EXCLUDE (delivered_at, file_key, line_no, usable)
FROM typed_cards
WHERE usable
QUALIFY status IS DISTINCT FROM 'REVERSED' AND row_number() OVER (
    PARTITION BY transaction_id ORDER BY updated_at DESC, delivered_at DESC, file_key DESC, line_no DESC
) = 1
