import json
from datetime import datetime, timezone

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from ordertide.feeds import CUSTOMERS, FEEDS, ORDERS
from ordertide.functions.json_encoding import build_json_payload
from ordertide.operators.messages import decode_accepted_messages
from ordertide.operators.publishing import publish
from ordertide.shop import Shop
from ordertide.sources.topics import FolderTopics, KafkaTopics
from ordertide.streaming.current_rows import CurrentCustomers
from ordertide.streaming.ingest import run_ingest
from ordertide.streaming.ingest_status import get_commit_history
from tests.support import to_multiset, make_dataframe, make_lake

CUSTOMER_STRATEGY = st.tuples(st.integers(-(2**63), 2**63 - 1), st.text(), st.text())


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(CUSTOMER_STRATEGY, min_size=20, max_size=60))
@example([(0, "".join(map(chr, range(0x300))), " ￿\U0010ffff$1\\u0041")])
def test_payloads_serialize_as_ascii_json_and_round_trip(spark, rows):
    messages = make_dataframe(spark, rows, CUSTOMERS).select(
        build_json_payload(CUSTOMERS).alias("payload")
    )
    assert to_multiset(messages) == to_multiset(
        (json.dumps(dict(zip(CUSTOMERS.columns, row))),) for row in rows
    )
    assert to_multiset(decode_accepted_messages(messages, CUSTOMERS)) == to_multiset(
        rows
    )


def test_publishing_twice_ingests_every_row_twice(spark, awkward, shop):
    rows_by_feed = awkward[0]
    for _ in range(2):
        publish(make_lake(spark, rows_by_feed), shop.outbox)
    run_ingest(shop, interval=None)
    for feed in FEEDS:
        assert to_multiset(shop.table(feed)) == to_multiset(rows_by_feed[feed] * 2)
        assert shop.topics.read(feed).select(
            "msg_offset"
        ).distinct().count() == 2 * len(rows_by_feed[feed])


def test_streaming_from_missing_topic_folder_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no folder of topics"):
        FolderTopics(spark, str(tmp_path / "missing")).stream(ORDERS)


def test_topic_without_messages_reads_as_empty(shop):
    assert decode_accepted_messages(shop.topics.read(ORDERS), ORDERS).collect() == []


@pytest.fixture
def kafka(spark):
    return KafkaTopics(spark, "broker.example:9092", {"maxOffsetsPerTrigger": "1000"})


def test_kafka_reads_from_earliest_offset_and_writes_with_acks_all(kafka):
    common_options = {
        "kafka.bootstrap.servers": "broker.example:9092",
        "maxOffsetsPerTrigger": "1000",
    }
    assert kafka.read_options(ORDERS) == common_options | {
        "subscribe": "orders",
        "startingOffsets": "earliest",
        "groupIdPrefix": "ordertide-orders",
        "maxRecordsPerPartition": "1000000",
    }
    assert kafka.write_options(ORDERS) == common_options | {
        "topic": "orders",
        "kafka.acks": "all",
    }


def test_kafka_records_convert_to_messages_with_unique_offsets(spark, kafka):
    records = spark.sql("""VALUES (0, 1L, TIMESTAMP '2025-07-01 12:00:00Z', X'7B7D'),
            (1, 1L, TIMESTAMP '2025-03-09 02:30:00Z', X'61FF'), (0, 2L, NULL, NULL)
        AS records(partition, offset, timestamp, value)""")
    assert kafka.messages(records).collect() == [
        (65536, datetime(2025, 7, 1, 12), "{}"),
        (65537, datetime(2025, 3, 9, 2, 30), "a�"),
        (131072, None, None),
    ]


def test_kafka_stream_uses_default_max_offsets_per_trigger_unless_overridden(
    spark, kafka
):
    default_kafka = KafkaTopics(spark, "broker.example:9092")
    assert default_kafka.stream_options(ORDERS)["maxOffsetsPerTrigger"] == "50000000"
    assert "maxOffsetsPerTrigger" not in default_kafka.read_options(ORDERS)
    assert kafka.stream_options(ORDERS) == kafka.read_options(ORDERS)


class FakeCustomerTopic(KafkaTopics):
    """Parquet-backed fake customer topic that mimics the Kafka connector's records."""

    SCHEMA = "partition int, offset bigint, timestamp timestamp, value string"

    def __init__(self, spark, folder):
        super().__init__(spark, "broker.example:9092")
        self.folder = str(folder)

    def add(self, *records: tuple[int, int, int, int, str]) -> None:
        """Append records given as (partition, offset, hour sent, customer ID, city) tuples."""
        rows = [
            (
                *partition_offset,
                datetime(2025, 7, 1, hour, tzinfo=timezone.utc),
                self.payload(customer_id, city),
            )
            for *partition_offset, hour, customer_id, city in records
        ]
        self.spark.createDataFrame(rows, self.SCHEMA).write.parquet(
            self.folder, "append"
        )

    @staticmethod
    def payload(customer_id: int, city: str) -> str:
        return json.dumps(
            {"customer_id": customer_id, "customer_name": "Ada", "city": city}
        )

    def read(self, feed):
        return self.messages(self.spark.read.parquet(self.folder))

    def stream(self, feed):
        return self.messages(
            self.spark.readStream.schema(self.SCHEMA).parquet(self.folder)
        )


def test_keeps_latest_customer_record_across_skewed_partitions(
    spark, warehouse, tmp_path
):
    topics = FakeCustomerTopic(spark, tmp_path)
    job = CurrentCustomers(Shop(spark, topics=topics, warehouse=warehouse))
    topics.add((1, 5, 12, 1, "new"), (0, 7, 12, 2, "old"))
    job.catch_up()
    topics.add((0, 900, 3, 1, "old"), (0, 8, 11, 2, "new, from a slow clock"))
    cities = job.catch_up().select("customer_id", "city")
    assert to_multiset(cities) == to_multiset(
        [(1, "new"), (2, "new, from a slow clock")]
    )


def test_backlog_includes_lagging_and_unconsumed_partitions(spark, warehouse, tmp_path):
    topics = FakeCustomerTopic(spark, tmp_path)
    shop = Shop(spark, topics=topics, warehouse=warehouse)
    topics.add((0, 899, 11, 1, "a"), (0, 900, 12, 1, "b"), (1, 4, 2, 1, "c"))
    run_ingest(shop, [CUSTOMERS], interval=None)
    topics.add((1, 5, 3, 1, "d"), (1, 6, 4, 1, "e"), (2, 0, 1, 1, "f"))
    assert get_commit_history(shop, [CUSTOMERS]).select(
        "messages", "backlog"
    ).collect() == [(3, 3)]
