-- uses: routed_deliveries
WITH daily AS (
    SELECT source_folder AS source_id, day, count(*) AS deliveries,
        count(*) FILTER (status <> 'PendingSelection') AS refused
    FROM routed_deliveries
    GROUP BY ALL
), compared AS (
    SELECT d.*, coalesce(sum(p.deliveries), 0)::BIGINT AS prior_deliveries,
        coalesce(sum(p.refused), 0)::BIGINT AS prior_refused
    FROM daily d LEFT JOIN daily p ON p.source_id = d.source_id AND p.day BETWEEN d.day - 7 AND d.day - 1
    GROUP BY ALL
)
SELECT *, refused >= 3 AND refused * greatest(prior_deliveries, 1) > 2 * prior_refused * deliveries AS alarm
FROM compared
