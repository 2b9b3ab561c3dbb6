"""Parse a message's `payload` column with built-in expressions.

Nearly all messages are *plain*: their fields are in schema order, correctly typed and unescaped.
These take a fast path of one regex match plus substring searches, about twice as fast as parsing.
The rest are parsed as variants. Unlike `from_json`, variant parsing is strict and distinguishes
a missing field from null and 12 from "12".
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from ordertide.feeds import Feed, Field

STARTS_WITH_OBJECT_SQL = r"payload RLIKE r'^[ \t\r\n]*+\{'"

# SQL that parses the payload's leading object as a variant; null if there is none.
LEADING_OBJECT = f"IF({STARTS_WITH_OBJECT_SQL}, try_parse_json(payload), NULL)"

# Values that need no coercion: integers too short to overflow, and strings without escapes.
_PLAIN_VALUE_PATTERNS = {
    "int": "-?(?:[1-9][0-9]{0,8}+|0)",
    "bigint": "-?(?:[1-9][0-9]{0,17}+|0)",
    "string": r'"[^"\\\x00-\x1f]*"',
}


def is_plain_payload(feed: Feed, extra_fields: bool = True) -> Column:
    """Check whether the payload is plain, which guarantees it is valid and needs no coercion."""
    members = ", ?".join(
        f'"{field.name}": ?{_PLAIN_VALUE_PATTERNS[field.type]}' for field in feed.fields
    )
    if extra_fields:
        string_pattern = _PLAIN_VALUE_PATTERNS["string"]
        number_pattern = _PLAIN_VALUE_PATTERNS["bigint"]
        required_names = "|".join(feed.columns)
        members += f'(?:, ?(?!"(?:{required_names})"){string_pattern}: ?(?:{string_pattern}|{number_pattern}))*+'
    return expr(rf"payload RLIKE r'^\{{{members}\}}\z'")


def plain_value_sql(field: Field) -> str:
    """Build SQL that extracts a field from a plain payload, where quotes are always delimiters."""
    suffix = f"""substring_index(payload, '"{field.name}":', -1)"""
    if field.type == "string":
        return f"""substring_index(substring_index({suffix}, '"', 2), '"', -1)"""
    return f"CAST(substring_index(substring_index({suffix}, ',', 1), '}}', 1) AS {field.type})"


def json_kind(variant: str, number_type_sql: str = "'number'") -> str:
    """Build SQL for a value's JSON type: string, null, boolean, array, object or `number_type_sql`."""
    type_map = """map(
        'STRING', 'string', 'VOID', 'null', 'BOOLEAN', 'boolean',
        'ARRAY', 'array', 'OBJECT', 'object')"""
    return f"coalesce({type_map}[substring_index(schema_of_variant({variant}), '<', 1)], {number_type_sql})"
