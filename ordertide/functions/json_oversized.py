"""Fallback parsing for valid JSON payloads that exceed the limits of Spark's parser.

Spark rejects numbers over 1,000 digits, field names over 50,000 characters, strings over 20 million
characters and nesting deeper than 1,000 levels. This module validates such payloads token by token
and extracts either the requested fields or the JSON types of their values.
"""

from collections.abc import Sequence

# Shorter payloads cannot hit any of the parser's limits.
SHORTEST_OVERSIZED = 1_000

# Validation time is quadratic in nesting depth, so deeper payloads are still treated as malformed.
MAX_DEPTH = 20_000

# `from_json` options that lift the length limits on numbers and strings.
NO_LENGTH_LIMITS = f"map('maxNumLen', '{2**31 - 1}', 'maxStringLen', '{2**31 - 1}')"

_STRING_PATTERN = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
_TOKEN_PATTERN = (
    rf"\G[ \t\r\n]*+({_STRING_PATTERN}|{_NUMBER_PATTERN}|true|false|null|[{{}}\[\],:])"
)

# A token's kind is its first character, or 0 for numbers, booleans and null.
_TOKEN_KIND_SQL = """IF(contains('"{}[],:', left(token, 1)), left(token, 1), '0')"""
_VALUE_START_KINDS = """'"0{['"""

# `expects` lists the valid next token kinds; `open` is the closing-bracket stack, innermost first.
_STATE_TRANSITION_SQL = f"""CASE
    WHEN NOT contains(at.expects, kind) OR octet_length(at.open) > {MAX_DEPTH}
        THEN array('', at.open)
    WHEN kind = '{{' THEN array('"}}', '}}' || at.open)
    WHEN kind = '[' THEN array({_VALUE_START_KINDS} || ']', ']' || at.open)
    WHEN kind = at.open THEN array('', '')
    WHEN kind IN ('}}', ']') THEN array(',' || substring(at.open, 2, 1), substring(at.open, 2))
    WHEN kind = ',' AND left(at.open, 1) = '}}' THEN array('"', at.open)
    WHEN kind IN (',', ':') THEN array({_VALUE_START_KINDS}, at.open)
    WHEN contains(at.expects, '0') THEN array(',' || left(at.open, 1), at.open)
    ELSE array(':', at.open) END"""


def pruned_object_sql(field_names: Sequence[str]) -> str:
    """Build SQL that prunes the payload's leading object to `field_names`; null if it is invalid.

    The result is a struct of `text`, the JSON with nested objects and arrays emptied, and
    `document`, a variant that preserves the value types but not their contents.
    """
    names_array = f"array({', '.join(map(repr, field_names))})"
    pruned_value = "CASE kind WHEN '{' THEN '{}' WHEN '[' THEN '[]' ELSE token END"

    def build_object_sql(value: str) -> str:
        member = f"""'"' || name || '":' || {value}"""
        members = f"zip_with({names_array}, at.found, (name, token) -> {member})"
        return f"'{{' || array_join({members}, ',') || '}}'"

    placeholder = """IF(token LIKE '"%', '""', IF(token RLIKE '^[-0-9]', '0', token))"""
    return _fold_members_sql(
        f"array_repeat(string(NULL), {len(field_names)})",
        f"zip_with({names_array}, at.found, (name, earlier) -> IF(name = at.name, {pruned_value}, earlier))",
        f"struct({build_object_sql('token')} AS text, try_parse_json({build_object_sql(placeholder)}) AS document)",
    )


def member_kinds_sql() -> str:
    """Build SQL that maps each field of the leading object to its JSON type; null if invalid."""
    json_type = """CASE left(token, 1)
        WHEN '"' THEN 'string' WHEN '{' THEN 'object' WHEN '[' THEN 'array' WHEN 'n' THEN 'null'
        WHEN 't' THEN 'boolean' WHEN 'f' THEN 'boolean' ELSE 'number' END"""
    other_entries = "map_filter(at.found, (name, earlier) -> name <> at.name)"
    updated_map = f"map_concat({other_entries}, map(at.name, {json_type}))"
    # Each field copies the map, so reject malformed payloads before building it.
    is_valid = _fold_members_sql("true", "true")
    return f"IF({is_valid}, {_fold_members_sql('CAST(map() AS map<string, string>)', updated_map)}, NULL)"


def _fold_members_sql(
    initial_sql: str, update_sql: str, result_sql: str = "at.found"
) -> str:
    """Build SQL that folds the leading object's members into `at.found`; null if it is invalid.

    `update_sql` may reference the member's `at.name` and its value's first `token` and `kind`.
    """
    initial_state = (
        f"named_struct('expects', '{{', 'open', '', 'name', '', 'found', {initial_sql})"
    )
    is_name = "at.open = '}' AND next[0] = ':'"
    is_value = f"at.open = '}}' AND at.expects = {_VALUE_START_KINDS}"
    decoded_name = (
        f"from_json('[' || token || ']', 'array<string>', {NO_LENGTH_LIMITS})[0]"
    )
    next_state = f"""named_struct(
        'expects', next[0], 'open', next[1],
        'name', IF({is_name}, {decoded_name}, at.name),
        'found', IF({is_value}, {update_sql}, at.found))"""
    transition = f"transform(array({_STATE_TRANSITION_SQL}), next -> {next_state})[0]"
    step = f"transform(array({_TOKEN_KIND_SQL}), kind -> {transition})[0]"
    return f"""aggregate(regexp_extract_all(payload, r'{_TOKEN_PATTERN}', 1), {initial_state},
        (at, token) -> {step}, at -> IF(at.expects || at.open = '', {result_sql}, NULL))"""
