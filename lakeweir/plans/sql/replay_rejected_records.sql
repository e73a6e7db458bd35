-- A rule still fails unless its field's text has exactly the shape that the repair mends.
-- uses: judged_expenses
WITH mended AS (
    SELECT file_key, line_no,
        regexp_replace(COLUMNS('^(createdat|lastupdatedat|time)$'),
            '^(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d)Z$', '\1.000Z'),
        regexp_replace(COLUMNS('^total'), '^([+-]?\d+),(\d\d?)$', '\1.\2')
    FROM judged_expenses
    WHERE route = 'rejected'
), rejudged AS (
    SELECT m.*, list_filter(string_split(e.failed_rules, ','), lambda rule: CASE rule
        WHEN 'createdat' THEN m.createdat IS NOT DISTINCT FROM e.createdat
        WHEN 'lastupdatedat' THEN m.lastupdatedat IS NOT DISTINCT FROM e.lastupdatedat
        WHEN 'time' THEN m.time IS NOT DISTINCT FROM e.time
        WHEN 'total' THEN m.total IS NOT DISTINCT FROM e.total
        WHEN 'totalwithouttax' THEN m.totalwithouttax IS NOT DISTINCT FROM e.totalwithouttax
        ELSE true END) AS failing
    FROM mended m JOIN judged_expenses e USING (file_key, line_no)
)
SELECT file_key, line_no, len(failing) = 0 AS released, array_to_string(failing, ',') AS failed_rules,
    createdat, lastupdatedat, time, total, totalwithouttax
FROM rejudged
