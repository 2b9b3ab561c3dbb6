from datetime import datetime

import pytest
from pyspark.errors import PySparkException

from ordertide.feeds import ORDERS
from ordertide.functions.times import time_bucket_start, time_bucket
from ordertide.operators.audits import audit_order_dates
from ordertide.operators.reports import orders_over_time
from tests.support import make_dataframe

VALID_TIMESTAMPS = {
    "2024-02-29": (datetime(2024, 2, 29), "date_only"),
    "2025-03-09T02:30": (datetime(2025, 3, 9, 2, 30), "local"),
    "2025-01-06T10:00:59.9999999": (datetime(2025, 1, 6, 10, 0, 59, 999999), "local"),
    "1582-10-10T00:00:00.5": (datetime(1582, 10, 10, 0, 0, 0, 500000), "local"),
    "2025-01-06T10:00Z": (datetime(2025, 1, 6, 10), "zoned"),
    "2025-01-06T02:00:01+05:30": (datetime(2025, 1, 5, 20, 30, 1), "zoned"),
    "2025-12-31T23:00-18:00": (datetime(2026, 1, 1, 17), "zoned"),
}

INVALID_TIMESTAMPS = [
    "",
    "null",
    "2025",
    "10:00",
    "2025-1-6",
    "2025-02-29",
    "2025-13-01",
    "2025-01-06Z",
    "2025-01-06T",
    "2025-01-06T10",
    "2025-01-06 10:00",
    "2025-01-06t10:00",
    "2025-01-06T24:00",
    "2025-01-06T24:00:00Z",
    "2025-01-06T10:60",
    "2025-01-06T10:00:60",
    "2016-12-31T23:59:60Z",
    "2025-01-06T10:00.5",
    "2025-01-06T10:00:00.",
    "2025-01-06T10:00:00.1234567890",
    "2025-01-06T10:00+0530",
    "2025-01-06T10:00+05:60",
    "2025-01-06T10:00+18:01",
    "2025-02-30T10:00Z",
    " 2025-01-06",
    "2025-01-06\n",
    "２０２５-01-06",
]


def make_orders_with_dates(spark, date_strings):
    return make_dataframe(
        spark, [(1, 1, date_string) for date_string in date_strings], ORDERS
    )


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kathmandu"])
def test_dates_are_parsed_strictly_regardless_of_session_time_zone(
    spark, settings, zone
):
    settings({"spark.sql.session.timeZone": zone})
    parsed = audit_order_dates(
        make_orders_with_dates(spark, [*VALID_TIMESTAMPS, *INVALID_TIMESTAMPS])
    ).collect()
    expected = VALID_TIMESTAMPS | dict.fromkeys(
        INVALID_TIMESTAMPS, (None, "unreadable")
    )
    assert {
        row.order_date: (row.order_time, row.date_form) for row in parsed
    } == expected


def test_strict_mode_raises_only_on_unparseable_date(spark):
    minute_counts = orders_over_time(
        make_orders_with_dates(spark, VALID_TIMESTAMPS), strict=True
    ).collect()
    assert sum(row.order_count for row in minute_counts) == len(VALID_TIMESTAMPS)
    with pytest.raises(PySparkException, match="unreadable order date: 2025-02-29"):
        orders_over_time(
            make_orders_with_dates(spark, ["2025-01-06", "2025-02-29"]), strict=True
        ).collect()


def test_time_buckets_round_down_before_epoch_and_in_dst_gap(spark):
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59, 999999),
        datetime(2025, 3, 9, 2, 30, 15),
    ]
    df = make_dataframe(spark, [(value,) for value in timestamps], "time timestamp_ntz")
    bucket_minutes = {"minute": 1, "hour": 60, "quarter_day": 360}
    buckets_df = df.withColumns(
        {name: time_bucket("time", minutes) for name, minutes in bucket_minutes.items()}
    )
    starts_df = buckets_df.select(
        *(time_bucket_start(name, minutes) for name, minutes in bucket_minutes.items())
    )
    assert starts_df.collect() == [
        (
            datetime(1969, 12, 31, 23, 59),
            datetime(1969, 12, 31, 23),
            datetime(1969, 12, 31, 18),
        ),
        (datetime(2025, 3, 9, 2, 30), datetime(2025, 3, 9, 2), datetime(2025, 3, 9)),
    ]
