-- uses: routed_deliveries
WITH times AS (
    SELECT source_id, event_time AS gap_start
    FROM routed_deliveries
    WHERE status = 'PendingSelection'
        AND event_time BETWEEN TIMESTAMPTZ '2024-01-01 00:00:00+00' AND TIMESTAMPTZ '2024-04-01 00:00:00+00'
    UNION SELECT source_id, TIMESTAMPTZ '2024-01-01 00:00:00+00' FROM allowed_sources
    UNION SELECT source_id, TIMESTAMPTZ '2024-04-01 00:00:00+00' FROM allowed_sources
), gaps AS (
    SELECT *, lead(gap_start) OVER (PARTITION BY source_id ORDER BY gap_start) AS gap_end FROM times
)
SELECT *, (epoch_us(gap_end) - epoch_us(gap_start)) // 1000000 AS gap_seconds,
    gap_end = TIMESTAMPTZ '2024-04-01 00:00:00+00' AS ongoing
FROM gaps
WHERE epoch_us(gap_end) - epoch_us(gap_start) > 86400000000
