SELECT topic, field_name,
    IF(json_kind IN ('integer', 'float'), 'number', json_kind) AS json_kind,
    c.field_name IS NOT NULL AS in_schema, count(*) AS messages,
    min(published_at) AS first_seen, max(published_at) AS last_seen
FROM message_fields LEFT JOIN feed_columns AS c USING (topic, field_name)
GROUP BY 1, 2, 3, 4
