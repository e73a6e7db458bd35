-- uses: expense_versions
WITH versions AS (
    SELECT *, {'month': strftime(timezone('UTC', spent_at), '%Y-%m'), 'currency': currency} AS bucket
    FROM expense_versions
), earlier AS (
    SELECT * FROM versions WHERE load_no < 3 QUALIFY age = min(age) OVER (PARTITION BY expense_id) AND NOT deleted
), present AS (
    SELECT * FROM versions WHERE age = 1 AND NOT deleted
), compared AS (
    SELECT coalesce(e.bucket, p.bucket) AS bucket, e.total AS reported, p.total AS latest
    FROM earlier e FULL JOIN present p ON e.expense_id = p.expense_id AND e.bucket IS NOT DISTINCT FROM p.bucket
)
SELECT
    bucket.month AS month, bucket.currency AS currency,
    coalesce(sum(reported), 0)::DECIMAL(28, 2) AS reported_total,
    coalesce(sum(latest), 0)::DECIMAL(28, 2) AS current_total,
    count(*) FILTER (reported IS NULL) AS added,
    count(*) FILTER (latest IS NULL) AS removed,
    count(*) FILTER (reported <> latest) AS changed
FROM compared
WHERE bucket.month <= '2024-02'
GROUP BY ALL
