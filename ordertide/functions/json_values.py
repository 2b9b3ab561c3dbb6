"""Cast a JSON value to its column's type. Mismatched types are coerced, never rejected:

    JSON type       as integer                           as string
    integer         unchanged, wrapping on overflow      its digits
    float           truncated toward zero and clamped    shortest round-trip representation
    string          parsed as a decimal number, else 0   unchanged
    boolean         1 or 0                               "true" or "false"
    null            0                                    "null"
    object, array   0                                    ""

Arguments and results are Spark SQL: `json_type` evaluates to a name from the first column, and
`text` to the value as `from_json` reads it into a string.
"""

_INTEGER_BIT_WIDTHS = {"int": 32, "bigint": 64}

# Numbers inside JSON strings, which may be padded with spaces and control characters.
_PADDED_PATTERN_TEMPLATE = r"^[\x00-\x20]*+{}[\x00-\x20]*+\z"
_INTEGER_PATTERN = _PADDED_PATTERN_TEMPLATE.format("[+-]?[0-9]++")
_DECIMAL_PATTERN = _PADDED_PATTERN_TEMPLATE.format(
    r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
)


def number_kind_sql(text: str) -> str:
    """Build SQL that labels a JSON number 'integer', or 'float' if it has a fraction or exponent."""
    return f"IF({text} RLIKE '^-?[0-9]++$', 'integer', 'float')"


def fits(json_type: str, text: str, data_type: str) -> str:
    """Build a SQL predicate for whether the value can be stored without coercion."""
    if data_type == "string":
        return f"{json_type} = 'string'"
    return f"{json_type} = 'integer' AND TRY_CAST({text} AS {data_type}) IS NOT NULL"


def cast_value_sql(json_type: str, text: str, data_type: str) -> str:
    """Build SQL that coerces the value to int, bigint or string. The result is never null."""
    return (
        _cast_to_string_sql(json_type, text)
        if data_type == "string"
        else _cast_to_integer_sql(json_type, text, data_type)
    )


def _cast_to_integer_sql(json_type: str, text: str, data_type: str) -> str:
    number = _trim_number_sql(text)
    return f"""CASE
        WHEN {json_type} = 'integer'
            THEN coalesce(TRY_CAST({text} AS {data_type}), {_wrap_integer_sql(text, data_type)})
        WHEN {json_type} = 'string' AND {text} RLIKE r'{_INTEGER_PATTERN}'
            THEN coalesce(TRY_CAST({number} AS {data_type}), 0)
        WHEN {json_type} = 'float' OR {json_type} = 'string' AND {text} RLIKE r'{_DECIMAL_PATTERN}'
            THEN {_clamp_to_range_sql(number, data_type)}
        WHEN {json_type} = 'boolean' AND {text} = 'true' THEN 1
        ELSE 0 END"""


def _cast_to_string_sql(json_type: str, text: str) -> str:
    return f"""CASE
        WHEN {json_type} IN ('string', 'integer', 'boolean') THEN {text}
        WHEN {json_type} = 'float' AND {text} LIKE '%E%' THEN {_format_double_sql(f"double({text})")}
        WHEN {json_type} = 'float' THEN {_trim_number_sql(text)}
        WHEN {json_type} = 'null' THEN 'null'
        ELSE '' END"""


def _trim_number_sql(text: str) -> str:
    """Strip padding and quotes. A float that overflows a double arrives quoted, as "Infinity"."""
    return rf"""regexp_replace({text}, r'[\x00-\x20"]', '')"""


def _clamp_to_range_sql(number: str, data_type: str) -> str:
    half_range = 2 ** (_INTEGER_BIT_WIDTHS[data_type] - 1)
    nearest_bound = f"IF({number} LIKE '-%', {-half_range}, {half_range - 1})"
    return f"coalesce(TRY_CAST(double({number}) AS {data_type}), {nearest_bound})"


def _wrap_integer_sql(digits: str, data_type: str) -> str:
    """Wrap an integer of any length into the type's range, one digit at a time."""
    modulus = 2 ** _INTEGER_BIT_WIDTHS[data_type]
    magnitude = f"""aggregate(
        regexp_extract_all({digits}, '[0-9]', 0), CAST(0 AS decimal(20)),
        (low, digit) -> CAST((low * 10 + int(digit)) % {modulus} AS decimal(20)))"""
    signed = f"IF({digits} LIKE '-%', -1, 1) * {magnitude}"
    return f"CAST(pmod({signed} + {modulus // 2}, {modulus}) - {modulus // 2} AS {data_type})"


def _format_double_sql(value: str) -> str:
    """Format a double in shortest round-trip form. Java 17 prints 2e23 as 1.9999999999999998E23."""
    pattern = "'0.' || repeat('0', places) || 'E0'"
    # In this range Java's digits are already rounded, so format the exact value instead.
    exact_value = f"bigint({value} / {2**62}) * {2**62}BD + bigint({value} % {2**62})"
    formatted = f"""IF(abs({value}) BETWEEN 1e17 AND 1e37,
        format_number({exact_value}, {pattern}), format_number({value}, {pattern}))"""
    candidates = f"transform(sequence(1, 17), places -> {formatted})"
    return f"filter({candidates}, spelling -> double(spelling) = {value})[0]"
