-- uses: judged_lines, line_fields
WITH valid AS (SELECT line_id FROM judged_lines WHERE origin = 'pending' AND failed_rules = '')
SELECT lower(name) AS column_name, min(wave) AS added_in_wave, count(DISTINCT line_id) AS non_null_rows,
    (SELECT count(*) FROM valid) AS table_rows
FROM line_fields JOIN valid USING (line_id)
WHERE name <> '_id' AND type <> 'NULL'
GROUP BY column_name
