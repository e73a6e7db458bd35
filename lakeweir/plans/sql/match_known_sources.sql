-- uses: routed_deliveries
SELECT
    source_id,
    (SELECT count(*) FROM routed_deliveries d WHERE d.source_id = s.source_id) AS deliveries,
    source_id IN (SELECT source_id FROM allowed_sources) AS exact_match,
    contains(
        (SELECT coalesce(string_agg(DISTINCT source_id, ',' ORDER BY source_id), '') FROM allowed_sources), source_id
    ) AS substring_match
FROM (SELECT source_id FROM routed_deliveries UNION SELECT source_id FROM allowed_sources) s
