-- Every message, with its payload as `body` if that is a UTF-8 JSON object.
SELECT * EXCLUDE (text),
    CASE WHEN encode(text) = payload AND regexp_matches(text, '^\s*\{') AND json_valid(text)
        THEN text END AS body
FROM (SELECT *, decode(payload, 'ignore') AS text FROM topic_messages)
