"""Order timestamp helpers. All use `timestamp_ntz` in UTC, independent of the session time zone.

Timestamp arguments are Spark SQL expressions, usually just a column name.
"""

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import expr

# Supported ISO 8601 formats. Spark's cast validates the date and time values, but on its own
# would also accept "10:00" or "2025".
_DATE_PATTERN = r"\d\d\d\d-\d\d-\d\d"
_TIME_PATTERN = r"T\d\d:\d\d(?::\d\d(?:\.\d{1,9})?)?"
_ZONE_OFFSET_PATTERN = r"(Z|[+-](?:(?:0\d|1[0-7]):[0-5]\d|18:00))\z"

# A midnight before any parseable timestamp, so integer division of elapsed time always rounds down.
_ORIGIN = "TIMESTAMP_NTZ '-0001-01-01 00:00:00'"
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"

MICROS_PER_MINUTE = 60 * 1_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE


def order_time(text: str = "order_date", strict: bool = False) -> Column:
    """Parse an ISO 8601 string as a UTC timestamp, truncated to microseconds.

    The zone defaults to UTC and the time to midnight. Unparseable input returns null, or fails
    the job if `strict` is set.
    """
    return expr(_order_time_sql(text, strict))


def register_sql_functions(spark: SparkSession) -> None:
    """Register strict `order_time` as the temporary SQL function from_iso8601_timestamp(text)."""
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION from_iso8601_timestamp(text string) "
        f"RETURNS timestamp_ntz RETURN {_order_time_sql('text', strict=True)}"
    )


def date_form(text: str = "order_date", parsed_time: str = "order_time") -> Column:
    """Classify `text` as date_only, local or zoned, or as unreadable if `parsed_time` is null."""
    return expr(f"""CASE
        WHEN {parsed_time} IS NULL THEN 'unreadable'
        WHEN NOT contains({text}, 'T') THEN 'date_only'
        WHEN {text} RLIKE r'{_ZONE_OFFSET_PATTERN}' THEN 'zoned'
        ELSE 'local' END""")


def to_utc_time(timestamp: str = "current_timestamp()") -> Column:
    """Convert a `timestamp` to `timestamp_ntz` in UTC. Defaults to the current time."""
    return expr(f"timestampadd(MICROSECOND, unix_micros({timestamp}), {_EPOCH})")


def units_between(unit: str, start: str, end: str) -> Column:
    """Return the number of whole units (e.g. HOUR) from `start` to `end`, truncated toward zero.

    Avoids `timestamp_diff`, which, like `date_trunc`, converts through the session time zone.
    """
    return expr(f"({end} - {start}) DIV INTERVAL 1 {unit}")


def micros_between(start: str, end: str) -> Column:
    """Return the microseconds from `start` to `end`; negative if `end` is earlier."""
    return units_between("MICROSECOND", start, end)


def time_bucket(timestamp: str, minutes: int) -> Column:
    """Return the index of the `minutes`-wide time bucket containing `timestamp`."""
    return expr(f"({timestamp} - {_ORIGIN}) DIV INTERVAL {minutes} MINUTE")


def time_bucket_start(bucket: str, minutes: int) -> Column:
    """Return the start of a `time_bucket`. Buckets that evenly divide a day align with midnight."""
    return expr(f"timestampadd(MINUTE, {bucket} * {minutes}, {_ORIGIN})")


def month_start(timestamp: str) -> Column:
    """Return the first day of the month containing `timestamp`."""
    return expr(f"trunc(date({timestamp}), 'month')")


def _order_time_sql(text: str, strict: bool) -> str:
    parse_sql = rf"""CASE
        WHEN {text} RLIKE r'^{_DATE_PATTERN}(?:{_TIME_PATTERN})?\z' THEN TRY_CAST({text} AS timestamp_ntz)
        WHEN {text} RLIKE r'^{_DATE_PATTERN}{_TIME_PATTERN}{_ZONE_OFFSET_PATTERN}' THEN convert_timezone(
            regexp_extract({text}, r'{_ZONE_OFFSET_PATTERN}'), 'UTC',
            TRY_CAST(regexp_replace({text}, r'{_ZONE_OFFSET_PATTERN}', '') AS timestamp_ntz))
        END"""
    error_sql = f"raise_error('unreadable order date: ' || {text})"
    return (
        f"coalesce({parse_sql}, IF({text} IS NULL, NULL, {error_sql}))"
        if strict
        else parse_sql
    )
