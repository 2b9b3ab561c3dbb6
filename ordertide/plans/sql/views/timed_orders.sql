-- Order rows with their UTC time and day, both null where the date is unreadable.
WITH parts AS (
    SELECT *,
        regexp_extract(
            order_date,
            '^(\d{4}-\d\d-\d\d)(?:T(\d\d):(\d\d)(?::(\d\d)(?:\.(\d{1,9}))?)?'
                || '(Z|([+-])(\d\d):(\d\d))?)?$',
            ['day', 'h', 'm', 's', 'fraction', 'zone', 'sign', 'zone_h', 'zone_m']) AS p
    FROM $orders
), numbers AS (
    SELECT *,
        ('0' || p.h)::BIGINT AS h, ('0' || p.m)::BIGINT AS m, ('0' || p.s)::BIGINT AS s,
        ('0' || p.zone_h)::BIGINT * 60 + ('0' || p.zone_m)::BIGINT AS shift,
        (h * 60 + m - IF(p.sign = '-', -shift, shift)) * 60 + s AS seconds
    FROM parts
)
SELECT * EXCLUDE (p, h, m, s, shift, seconds),
    CASE WHEN h < 24 AND m < 60 AND s < 60 AND p.zone_m < '60' AND shift <= 18 * 60
        THEN TRY_CAST(p.day AS DATE)
            + to_microseconds(seconds * 1000000 + rpad(p.fraction, 6, '0')::BIGINT)
    END AS order_time,
    order_time::DATE AS order_day,
    CASE
        WHEN order_time IS NULL THEN 'unreadable' WHEN p.h = '' THEN 'date_only'
        WHEN p.zone = '' THEN 'local' ELSE 'zoned'
    END AS date_form
FROM numbers
