-- The members of the JSON object that a payload begins with; null if there is none.
SELECT *,
    regexp_extract_all(nullif(regexp_extract(payload, '$json_object'), ''), '$json_member') AS members
FROM all_messages
