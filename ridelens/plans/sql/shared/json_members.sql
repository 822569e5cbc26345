-- One row per top-level member of each JSON object in the enclosing statement's table "messages".
WITH documents AS (
    SELECT seq, CASE WHEN json_valid(try(decode(msg_value))) THEN try(decode(msg_value)) END AS document
    FROM messages
), members AS (
    SELECT seq, document, unnest(list_append(json_keys(document), '')) AS name
    FROM documents
    WHERE json_type(document) = 'OBJECT'
)
SELECT seq, name,
       coalesce(json_type(document, '/' || name), 'NULL') AS kind,
       document ->> ('/' || name) AS content,
       CASE WHEN kind = 'DOUBLE' THEN try_cast(trunc(try_cast(content AS DOUBLE)) AS BIGINT)
            WHEN regexp_full_match(content, '[+-]?[0-9]+') THEN try_cast(content AS BIGINT) END AS number
FROM members
