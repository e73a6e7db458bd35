-- Walks backwards from the keys that have no move, and so never enters a cycle.
-- uses: first_moves
WITH RECURSIVE ending AS (
    SELECT key_from, key_to AS final_key, 1::BIGINT AS hops
    FROM first_moves
    WHERE key_to NOT IN (SELECT key_from FROM first_moves)
    UNION ALL
    SELECT m.key_from, e.final_key, e.hops + 1 FROM first_moves m JOIN ending e ON m.key_to = e.key_from
)
SELECT key_from AS start_key, final_key, hops, final_key IS NULL AS loops
FROM first_moves LEFT JOIN ending USING (key_from)
