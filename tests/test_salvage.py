"""Rejected messages are repaired only when no data is lost. All payloads here are synthetic."""

import json

from ordertide.feeds import CUSTOMERS, FEEDS
from ordertide.operators.salvage import salvaged_messages
from ordertide.plans import quality
from ordertide.sources.topics import MESSAGE_SCHEMA
from tests.support import as_messages, make_dataframe

SIMPLE_PAYLOAD = json.dumps(
    {"customer_id": 2**40, "customer_name": "Zoë", "city": "Oslo"}
)

# The string values resemble the malformed JSON patterns that the repair rules match.
SPECIAL_CHARS_PAYLOAD = json.dumps(
    {"customer_id": 1, "customer_name": 'O\'Neil ,} "CITY": \\', "city": "[a, ]"}
)

REPAIRABLE_CASES = [
    (SIMPLE_PAYLOAD.replace('"', "'"), "single_quotes", SIMPLE_PAYLOAD),
    (SPECIAL_CHARS_PAYLOAD[:-1] + ", \n}", "trailing_comma", SPECIAL_CHARS_PAYLOAD),
    (f" [ {SPECIAL_CHARS_PAYLOAD} ]", "array_of_one", SPECIAL_CHARS_PAYLOAD),
    (
        f'{{"version": 2, "data": {SPECIAL_CHARS_PAYLOAD}}}',
        "data_envelope",
        SPECIAL_CHARS_PAYLOAD,
    ),
    (
        SPECIAL_CHARS_PAYLOAD.replace("customer_id", "CUSTOMER_ID"),
        "upper_case_name",
        SPECIAL_CHARS_PAYLOAD,
    ),
]

UNCHANGED_PAYLOADS = [
    SIMPLE_PAYLOAD,
    None,
    "",
    "upstream timeout",
    SIMPLE_PAYLOAD[:-5],
    SIMPLE_PAYLOAD.replace('"city"', '"town"'),
    f"[{SIMPLE_PAYLOAD}, {SIMPLE_PAYLOAD}]",
    SPECIAL_CHARS_PAYLOAD.replace('"', "'"),
]


def test_repairs_only_fully_recoverable_rejected_messages(spark):
    payloads = [payload for payload, _, _ in REPAIRABLE_CASES] + UNCHANGED_PAYLOADS
    salvaged = salvaged_messages(
        make_dataframe(spark, as_messages(payloads), MESSAGE_SCHEMA), CUSTOMERS
    )
    assert sorted(salvaged.collect()) == [
        ("customers", offset, error_type, repaired)
        for offset, (_, error_type, repaired) in enumerate(REPAIRABLE_CASES)
    ]


def test_salvaged_messages_were_rejected_and_contain_all_fields(spark, awkward_dir):
    rejected = {row[:2] for row in quality.bad_records(spark, awkward_dir).collect()}
    salvaged = quality.salvage_rejected_messages(spark, awkward_dir).collect()
    assert salvaged and {row[:2] for row in salvaged} < rejected
    columns = {feed.name: feed.columns for feed in FEEDS}
    assert all(list(json.loads(row.payload)) == columns[row.topic] for row in salvaged)
