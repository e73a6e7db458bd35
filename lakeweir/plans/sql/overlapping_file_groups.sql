WITH RECURSIVE holdings AS (
    SELECT DISTINCT _id.oid AS oid, file_key FROM raw_expenses WHERE _id.oid <> ''
), sharing AS (
    SELECT a.file_key, b.file_key AS other, oid
    FROM holdings a JOIN holdings b USING (oid)
    WHERE a.file_key <> b.file_key
), reach AS (
    SELECT DISTINCT file_key, file_key AS least FROM raw_expenses
    UNION
    SELECT s.other, r.least
    FROM reach r JOIN (SELECT DISTINCT file_key, other FROM sharing) s USING (file_key)
    WHERE r.least < s.other
), grouped AS (
    SELECT file_key, min(least) AS group_key FROM reach GROUP BY file_key
)
SELECT *, count(*) OVER (PARTITION BY group_key) AS group_files,
    (SELECT count(DISTINCT oid) FROM sharing s WHERE s.file_key = g.file_key) AS shared_records
FROM grouped g
