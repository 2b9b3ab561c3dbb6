SELECT topic, date_trunc('hour', published_at) AS publish_hour, count(*) AS messages,
    count(good.msg_offset) AS accepted, messages - accepted AS rejected,
    coalesce(sum(strlen(payload)), 0)::BIGINT AS payload_bytes,
    rejected >= 3 AND rejected * 10 > messages AS alert
FROM all_messages
LEFT JOIN (SELECT DISTINCT topic, msg_offset FROM decoded_fields) AS good USING (topic, msg_offset)
GROUP BY topic, publish_hour
