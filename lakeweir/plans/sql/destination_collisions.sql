-- uses: routed_deliveries, promote_settled
WITH planned AS (
    SELECT 'intake' AS stage, dest_prefix || name AS dest_key, object_key
    FROM routed_deliveries WHERE allowed AND to_move
    UNION ALL SELECT 'promotion', final_key, object_key FROM promote_settled WHERE action = 'moved'
), targets AS (
    SELECT stage, dest_key, count(*) AS moves,
        dest_key IN (SELECT object_key FROM lake_objects) AS already_listed, min(object_key) AS first_key
    FROM planned
    GROUP BY stage, dest_key
)
SELECT * FROM targets WHERE moves > 1 OR already_listed
