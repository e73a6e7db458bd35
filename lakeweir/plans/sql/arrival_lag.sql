-- uses: expense_versions
WITH lags AS (
    SELECT
        timezone('UTC', delivered_at)::DATE AS day,
        floor((epoch_us(delivered_at) - epoch_us(updated_at)) / 1000000)::BIGINT AS seconds,
        EXISTS (
            SELECT 1 FROM expense_versions newer
            WHERE newer.expense_id = v.expense_id AND newer.updated_at > v.updated_at
                AND newer.delivered_at < v.delivered_at
        ) AS overtaken
    FROM expense_versions v
)
SELECT
    day,
    count(*) AS records,
    count(*) FILTER (seconds > 86400) AS late_records,
    count(*) FILTER (overtaken) AS out_of_order,
    list_sort(list(seconds))[(count(*) + 1) // 2] AS median_lag_s,
    list_sort(list(seconds))[(99 * count(*) + 99) // 100] AS p99_lag_s,
    max(seconds) AS max_lag_s
FROM lags
GROUP BY day
