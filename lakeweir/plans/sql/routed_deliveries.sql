-- uses: routed_writes
SELECT * FROM routed_writes WHERE origin = 'messages'
