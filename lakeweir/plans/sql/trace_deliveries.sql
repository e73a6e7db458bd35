-- uses: routed_deliveries, describe_objects
WITH stamped AS (
    SELECT *, try_strptime(name[:16], '%Y%m%d_%H%M%S_') AS stamp
    FROM describe_objects
    WHERE zone IN ('PendingSelection', 'PendingValidations') AND strftime(stamp, '%Y%m%d_%H%M%S_') = name[:16]
), traced AS (
    SELECT d.object_key, d.event_time, count(c.object_key) AS copies,
        first(c.object_key ORDER BY c.zone DESC, c.object_key) AS copy_key, max(c.zone) AS copy_zone
    FROM routed_deliveries d
    LEFT JOIN stamped c ON c.root = d.root AND c.source_id = d.source_id AND c.name[17:] = d.name
        AND epoch(c.stamp) - floor(epoch(d.event_time)) BETWEEN 0 AND 60
    WHERE d.status = 'PendingSelection'
    GROUP BY ALL
)
SELECT t.object_key, event_time, copies, coalesce(copy_key, o.object_key) AS current_key,
    coalesce(copy_zone, if(o.object_key IS NULL, 'Lost', 'Delivered')) AS location
FROM traced t LEFT JOIN lake_objects o ON o.object_key = t.object_key
