"""Serialize rows as JSON messages in the format used by the shop's producers.

The format is ASCII-only with a space after each colon and comma, which `to_json` cannot produce.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from ordertide.feeds import Feed, Field

# Printable ASCII needs no escaping, except for the double quote and backslash.
_UNESCAPED_CHAR_PATTERN = r"[ !#-\[\]-~]"

# SQL map from a character to its two-character JSON escape sequence.
_SHORT_ESCAPES = r"""map(
    '"', r'\"', '\\', r'\\', '\b', r'\b', chr(12), r'\f', '\n', r'\n', '\r', r'\r', '\t', r'\t')"""


def build_json_payload(feed: Feed) -> Column:
    """Serialize the feed's columns as a JSON object, in schema order."""
    members = " || ', ' || ".join(map(_json_member_sql, feed.fields))
    return expr(f"'{{' || {members} || '}}'")


def _json_member_sql(field: Field) -> str:
    value = (
        _json_string_sql(field.name)
        if field.type == "string"
        else f"string({field.name})"
    )
    return f"""'"{field.name}": ' || coalesce({value}, 'null')"""


def _json_string_sql(text: str) -> str:
    """Build SQL that quotes `text`, passing through runs of safe characters and escaping others."""
    segments = f"regexp_extract_all({text}, r'(?s){_UNESCAPED_CHAR_PATTERN}++|.', 0)"
    unicode_escapes = (
        r"regexp_replace(lower(hex(encode(piece, 'UTF-16BE'))), '(.{4})', r'\\u$1')"
    )
    encoded_segment = f"IF(piece RLIKE r'{_UNESCAPED_CHAR_PATTERN}', piece, nvl({_SHORT_ESCAPES}[piece], {unicode_escapes}))"
    escaped = f"array_join(transform({segments}, piece -> {encoded_segment}), '')"
    return rf"""concat('"', IF({text} RLIKE r'^{_UNESCAPED_CHAR_PATTERN}*+\z', {text}, {escaped}), '"')"""
