-- The required fields of accepted messages, with the value that is stored for each.
WITH required AS (
    SELECT *,
        1::HUGEINT << (bits - 1) AS half,
        CASE json_kind
            WHEN 'string' THEN json_extract_string(literal, '$')
            WHEN 'array' THEN '' WHEN 'object' THEN '' ELSE literal
        END AS text,
        regexp_replace(text, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS trimmed,
        regexp_full_match(trimmed, '[+-]?[0-9]+') AS is_whole,
        CASE WHEN is_whole THEN TRY_CAST(trimmed AS HUGEINT) END AS whole,
        coalesce(whole >= -half AND whole < half, false) AS fits,
        CASE WHEN regexp_full_match(trimmed, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN TRY_CAST(trimmed AS DOUBLE) END AS real
    FROM message_fields JOIN feed_columns USING (topic, field_name)
    QUALIFY count(*) OVER (PARTITION BY topic, msg_offset)
        = CASE topic WHEN 'order_items' THEN 5 WHEN 'products' THEN 4 ELSE 3 END
)
SELECT topic, msg_offset, published_at, field_name, json_kind,
    CASE WHEN bits IS NULL THEN json_kind <> 'string' ELSE json_kind <> 'integer' OR NOT fits END
        AS converted,
    CASE
        WHEN bits IS NULL THEN NULL
        WHEN fits THEN whole
        WHEN json_kind = 'integer' THEN ((whole + half) & (2 * half - 1)) - half
        WHEN literal = 'true' THEN 1
        WHEN is_whole OR real IS NULL THEN 0
        WHEN real >= half THEN half - 1
        WHEN real <= -half THEN -half
        ELSE trunc(real)::HUGEINT
    END::BIGINT AS stored_int,
    CASE
        WHEN bits IS NOT NULL THEN NULL
        WHEN json_kind <> 'float' THEN text
        WHEN real = 0 OR abs(real) >= 0.001 AND abs(real) < 1e7 THEN real::VARCHAR
        ELSE regexp_replace(
            [printf('%.' || n || 'E', real) FOR n IN range(1, 17)
                IF printf('%.' || n || 'E', real)::DOUBLE = real][1],
            'E\+?(-?)0*', 'E\1')
    END AS stored_text
FROM required
