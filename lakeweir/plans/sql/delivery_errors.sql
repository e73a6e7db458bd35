-- uses: routed_deliveries, announced_objects
SELECT object_key, event_time, source_id, reason, dest_prefix, count(DISTINCT message_id) AS messages
FROM routed_deliveries JOIN announced_objects USING (object_key, event_time)
WHERE status <> 'PendingSelection'
GROUP BY ALL
