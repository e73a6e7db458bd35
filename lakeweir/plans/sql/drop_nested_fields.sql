-- uses: pending_paths
SELECT path, count(DISTINCT line_id) AS records
FROM pending_paths
WHERE type NOT IN ('NULL', 'OBJECT')
    AND NOT list_has_any(list_append(ancestors, path), ['_id.oid', '_id', 'receipt.scan.device', 'audit.user'])
GROUP BY path
