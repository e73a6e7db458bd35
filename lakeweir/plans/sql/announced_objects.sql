-- Every record of every message. The key is cut into whole UTF-8 sequences, broken ones and plain text.
WITH elements AS (
    SELECT message_id, received_at, generate_subscripts(records, 1) - 1 AS record_no, unnest(records) AS element
    FROM object_notifications
), cut AS (
    SELECT *, regexp_extract_all(
        replace(element.s3.object.key, '+', ' '),
        '(?i)%(?:C[2-9A-F]|D[0-9A-F])%[89AB][0-9A-F]'
        || '|%(?:E0%[AB]|ED%[89]|E[1-9A-CEF]%[89AB])[0-9A-F](?:%[89AB][0-9A-F])?'
        || '|%(?:F0%[9AB]|F4%8|F[1-3]%[89AB])[0-9A-F](?:%[89AB][0-9A-F]){0,2}'
        || '|%[0-9A-F]{2}|%|[^%]+'
    ) AS pieces
    FROM elements
)
SELECT
    message_id,
    received_at,
    record_no::INTEGER AS record_no,
    element.s3.bucket.name AS bucket,
    array_to_string(list_transform(pieces, lambda piece: CASE
        WHEN piece LIKE '\%_%' ESCAPE '\' THEN coalesce(try(url_decode(piece)), chr(65533))
        ELSE piece END), '') AS object_key,
    coalesce(element.eventtime, received_at) AS event_time,
    element.s3.object.size AS size,
    element.s3.object.etag AS etag
FROM cut
