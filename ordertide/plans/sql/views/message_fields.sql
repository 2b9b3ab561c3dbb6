-- Each top-level name of a message with its last value, as written.
WITH members AS (
    SELECT topic, msg_offset, published_at,
        unnest(members) AS member, generate_subscripts(members, 1) AS position
    FROM message_members
), parts AS (
    SELECT *, regexp_extract(member, '(?s)^("(?:[^"\\]|\\.)*")\s*:\s*(.*)$', ['name', 'value']) AS part
    FROM members
)
SELECT topic, msg_offset, published_at,
    json_extract_string(part.name, '$') AS field_name,
    arg_max(part.value, position) AS literal,
    CASE
        WHEN literal = 'null' THEN 'null'
        WHEN literal IN ('true', 'false') THEN 'boolean'
        WHEN literal LIKE '"%' THEN 'string'
        WHEN literal LIKE '[%' THEN 'array'
        WHEN literal LIKE '{%' THEN 'object'
        WHEN regexp_full_match(literal, '-?[0-9]+') THEN 'integer'
        ELSE 'float'
    END AS json_kind
FROM parts
GROUP BY 1, 2, 3, 4
