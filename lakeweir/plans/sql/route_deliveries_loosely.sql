-- uses: routed_deliveries, match_known_sources
SELECT
    object_key, event_time, source_id,
    if(status = 'InvalidPath', status, target_zone) AS status,
    root || '/' || target_zone || '/' || if(substring_match, source_id, '') || dest_prefix[-17:] AS dest_prefix,
    to_move
FROM (
    SELECT *, if(substring_match AND object_key LIKE '%.json', 'PendingSelection', 'Rejected') AS target_zone
    FROM routed_deliveries JOIN match_known_sources USING (source_id)
)
