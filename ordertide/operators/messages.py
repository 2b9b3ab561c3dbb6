"""Parse messages into typed rows and report rejected ones. Supports batch and streaming input.

A message is accepted if it begins with a strictly valid JSON object that has every field of its
feed. Keys are case-sensitive, duplicate keys use the last value, and extra fields and trailing text
are ignored.
"""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, explode, expr, lit, when

from ordertide.feeds import Feed, Field
from ordertide.functions.fences import with_pushdown_barrier
from ordertide.functions.json_oversized import (
    NO_LENGTH_LIMITS,
    SHORTEST_OVERSIZED,
    pruned_object_sql,
    member_kinds_sql,
)
from ordertide.functions.json_payloads import (
    LEADING_OBJECT,
    STARTS_WITH_OBJECT_SQL,
    is_plain_payload,
    json_kind,
    plain_value_sql,
)
from ordertide.functions.json_values import cast_value_sql, fits, number_kind_sql

REJECTED_SCHEMA = "topic string, msg_offset bigint, reason string, log_line string"


def validate(
    messages: DataFrame, feed: Feed, optional: Sequence[str] = ()
) -> DataFrame:
    """Add each message's rejection `reason` (empty, malformed or missing_field), or null if valid.

    Also adds the `plain` flag, the parsed `document` for non-plain payloads, and a pruned `abridged`
    form for payloads too large to parse. The latter two include the `optional` fields.
    """
    is_oversized_sql = f"NOT plain AND document IS NULL AND {_may_be_oversized()}"
    pruned_sql = (
        f"IF({is_oversized_sql}, {pruned_object_sql([*feed.columns, *optional])}, NULL)"
    )
    has_fields_sql = " AND ".join(
        f"{_variant_field_sql(name)} IS NOT NULL" for name in feed.columns
    )
    reason_sql = rf"""CASE
        WHEN plain OR {has_fields_sql} THEN NULL
        WHEN document IS NOT NULL THEN 'missing_field'
        WHEN payload RLIKE r'[^ \t\r\n]' THEN 'malformed'
        ELSE 'empty' END"""
    return (
        messages.withColumn("plain", is_plain_payload(feed, extra_fields=not optional))
        .withColumn("document", expr(f"IF(plain, NULL, {LEADING_OBJECT})"))
        .withColumn("abridged", expr(pruned_sql))
        .withColumn("document", coalesce("document", "abridged.document"))
        .withColumn("reason", with_pushdown_barrier(expr(reason_sql)))
    )


def decode(messages: DataFrame, feed: Feed, optional: Sequence[str] = ()) -> DataFrame:
    """Add the feed's columns, all non-null for accepted messages, and any rejection `reason`.

    The `optional` fields are added as strings, and are null where they are absent or JSON null.
    """
    if not all(re.fullmatch("[A-Za-z][A-Za-z0-9_]*", name) for name in optional):
        raise ValueError(
            f"optional fields need plain names, unlike {', '.join(optional)}"
        )
    cast_exprs = [
        f"{cast_value_sql(*_get_parsed_field_refs(field))} AS {field.name}"
        for field in feed.fields
    ]
    optional_fields = [Field(name, "string") for name in optional]
    for field in optional_fields:
        is_null_sql = (
            f"{_variant_field_sql(field.name)} IS NULL OR kinds.{field.name} = 'null'"
        )
        cast_exprs.append(
            f"IF({is_null_sql}, NULL, {cast_value_sql(*_get_parsed_field_refs(field))}) AS {field.name}"
        )
    parsed_sql = _bind_parsed_fields(
        [*feed.fields, *optional_fields], f"struct({', '.join(cast_exprs)})"
    )
    value_exprs = (
        f"IF(plain, {plain_value_sql(field)}, parsed.{field.name}) AS {field.name}"
        for field in feed.fields
    )
    return (
        validate(messages, feed, optional)
        .withColumn(
            "parsed", expr(f"IF(NOT plain AND reason IS NULL, {parsed_sql}, NULL)")
        )
        .selectExpr(
            *messages.columns,
            "reason",
            *value_exprs,
            *(f"parsed.{name}" for name in optional),
        )
    )


def decode_accepted_messages(messages: DataFrame, feed: Feed) -> DataFrame:
    """Return one row per accepted message with its offset, timestamp and the feed's columns."""
    return decode(messages, feed).filter("reason IS NULL").drop("reason", "payload")


def rejected_messages(messages: DataFrame, feed: Feed) -> DataFrame:
    """Return one row per rejected message with its reason and a log line quoting the full payload."""
    return build_rejection_log(validate(messages, feed), feed)


def build_rejection_log(validated_df: DataFrame, feed: Feed) -> DataFrame:
    """Build the `rejected_messages` output from messages that already have a `reason` column."""
    return validated_df.filter("reason IS NOT NULL").selectExpr(
        f"'{feed.name}' AS topic",
        "msg_offset",
        "reason",
        f"'Bad {feed.title} JSON: ' || coalesce(payload, 'null') AS log_line",
    )


def coerced_fields(messages: DataFrame, feed: Feed) -> DataFrame:
    """Return one row per field of an accepted message that required type coercion."""

    def build_field_struct_sql(field: Field) -> str:
        cast_sql = cast_value_sql(*_get_parsed_field_refs(field))
        int_sql, text_sql = (
            ("NULL", cast_sql) if field.type == "string" else (cast_sql, "NULL")
        )
        return f"""struct(
            '{field.name}' AS field_name, kinds.{field.name} AS json_kind,
            bigint({int_sql}) AS stored_int, string({text_sql}) AS stored_text,
            {fits(*_get_parsed_field_refs(field))} AS fits)"""

    fields_sql = _bind_parsed_fields(
        feed.fields, f"array({', '.join(map(build_field_struct_sql, feed.fields))})"
    )
    return (
        validate(messages.filter(~is_plain_payload(feed)), feed)
        .filter("reason IS NULL")
        .selectExpr(f"'{feed.name}' AS topic", "msg_offset", f"inline({fields_sql})")
        .filter("NOT fits")
        .drop("fits")
    )


def fields_in_use(messages: DataFrame, feed: Feed) -> DataFrame:
    """Profile top-level field names and JSON types, with counts and first and last seen times."""
    expected_kinds_sql = ", ".join(
        f"'{field.name}', '{'string' if field.type == 'string' else 'number'}'"
        for field in feed.fields
    )
    parsed_kinds_sql = f"""transform_values(
        CAST({LEADING_OBJECT} AS map<string, variant>), (name, value) -> {json_kind("value")})"""
    observed_kinds_sql = f"coalesce({parsed_kinds_sql}, IF({_may_be_oversized()}, {member_kinds_sql()}, NULL))"
    is_plain = is_plain_payload(feed, extra_fields=False)
    kinds = when(is_plain, expr(f"map({expected_kinds_sql})")).otherwise(
        expr(observed_kinds_sql)
    )
    return (
        messages.select("published_at", explode(kinds).alias("field_name", "json_kind"))
        .groupBy(lit(feed.name).alias("topic"), "field_name", "json_kind")
        .agg(
            col("field_name").isin(feed.columns).alias("in_schema"),
            expr("count(*) AS messages"),
            expr("min(published_at) AS first_seen"),
            expr("max(published_at) AS last_seen"),
        )
    )


def _bind_parsed_fields(fields: Sequence[Field], result_sql: str) -> str:
    """Wrap `result_sql` so it can reference the `kinds` and `texts` of a validated message's fields.

    `transform` over a single-element array acts as a let binding in SQL. Spark also skips codegen
    for it, which keeps this large, rarely used branch out of every query's hot loop.
    """
    # A variant drops the ".0" of 2.0 and loses precision on huge integers; from_json preserves both.
    string_schema = ", ".join(f"{name} string" for name, _ in fields)
    texts_sql = f"from_json(coalesce(abridged.text, payload), '{string_schema}', {NO_LENGTH_LIMITS})"
    kinds_sql = ", ".join(
        f"{json_kind(_variant_field_sql(name), number_kind_sql(f'texts.{name}'))} AS {name}"
        for name, _ in fields
    )
    inner_sql = f"transform(array(struct({kinds_sql})), kinds -> {result_sql})[0]"
    return f"transform(array({texts_sql}), texts -> {inner_sql})[0]"


def _may_be_oversized() -> str:
    return f"octet_length(payload) >= {SHORTEST_OVERSIZED} AND {STARTS_WITH_OBJECT_SQL}"


def _variant_field_sql(name: str) -> str:
    return f"variant_get(document, '$.{name}')"


def _get_parsed_field_refs(field: Field) -> tuple[str, str, str]:
    """Return a field's kind and text references from `_bind_parsed_fields`, and its target type."""
    return f"kinds.{field.name}", f"texts.{field.name}", field.type
