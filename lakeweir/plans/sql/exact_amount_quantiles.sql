-- What the quantile sketches estimate.
-- uses: expense_versions
SELECT currency, category, count(*) AS records, min(total) AS min_total, max(total) AS max_total,
    quantile_disc(total, 0.5) AS p50, quantile_disc(total, 0.9) AS p90, quantile_disc(total, 0.99) AS p99
FROM expense_versions
GROUP BY ALL
