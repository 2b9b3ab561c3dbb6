"""Recover rejected messages whose payloads are complete but malformed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from ordertide.feeds import Feed
from ordertide.functions.json_encoding import build_json_payload
from ordertide.operators.messages import decode_accepted_messages, validate

# Matches a JSON string literal. Repairs use it to skip over strings and leave values unchanged.
_JSON_STRING_PATTERN = r'"(?:[^"\\]|\\.)*+"'

# Maps each fault name to its repair SQL. The first repair that yields a valid message is used.
_REPAIRS = {
    "trailing_comma": rf"regexp_replace(payload, r'(?s)({_JSON_STRING_PATTERN})|,(?=\s*+[}}\]])', '$1')",
    "single_quotes": """IF(contains(payload, '"'), NULL, replace(payload, "'", '"'))""",
    "array_of_one": (
        r"IF(json_array_length(payload) = 1, regexp_replace(payload, r'^\s*\[', ''), NULL)"
    ),
    "data_envelope": "get_json_object(payload, '$.data')",
}


def salvaged_messages(messages: DataFrame, feed: Feed) -> DataFrame:
    """Return one row per rejected message that passes validation after a single repair.

    The payload is re-serialized, ready to be republished or passed to a backfill. Messages that
    are truncated or missing a field stay rejected: values are never imputed.
    """
    repairs = {**_REPAIRS, "upper_case_name": _lowercase_field_names_sql(feed)}
    stack_args = ", ".join(
        f"{rank}, '{fault}', {repair_sql}"
        for rank, (fault, repair_sql) in enumerate(repairs.items())
    )
    repair_candidates = (
        validate(messages, feed)
        .filter("reason <> 'empty'")
        .selectExpr(
            "msg_offset",
            f"stack({len(repairs)}, {stack_args}) AS (rank, fault, payload)",
        )
    )
    return (
        decode_accepted_messages(repair_candidates, feed)
        .withColumn("payload", build_json_payload(feed))
        .groupBy(lit(feed.name).alias("topic"), "msg_offset")
        .agg(
            expr("min_by(fault, rank) AS fault"),
            expr("min_by(payload, rank) AS payload"),
        )
    )


def _lowercase_field_names_sql(feed: Feed) -> str:
    repair_sql = "payload"
    for name in feed.columns:
        repair_sql = rf"""regexp_replace({repair_sql}, r'(?i)(?<!\\)"{name}"(?=\s*+:)', '"{name}"')"""
    return repair_sql
