"""Sessionize each customer's orders using a 30-minute inactivity gap.

`session_window` needs a watermark to emit anything, and sorts a customer's orders in one task.
This job instead buckets time into slots as long as the gap. Orders in the same slot always share a
session, so only a customer's slots are sorted, and their number is bounded by the time range.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, expr, lit, row_number, sequence

from ordertide.feeds import ORDERS
from ordertide.functions.sums import sum_columns
from ordertide.functions.times import time_bucket
from ordertide.operators.combine import lookup_join, union_all
from ordertide.operators.sales import get_dated_orders
from ordertide.session import cached
from ordertide.shop import Shop
from ordertide.streaming.jobs import StreamJob
from ordertide.streaming.live_table import build_changeset, netted, merge_spans_by_key

_SLOT_KEYS = ["slot", "customer_id"]
_SESSION_KEYS = ["customer_id", "session_start", "session_end"]
_PARTIAL_SESSION_COLUMNS = ["customer_id", "first_time", "last_time", "total_orders"]

# A level-n cell is 16^n slots wide. The widest covers the full date range with one-minute slots.
_LEVELS, _LEVEL_BITS, _CELL_BITS = 10, 4, 40


class CustomerSessions(StreamJob):
    """Retains every session, open or closed, so that a late order can extend one or merge two.

    Each session is one row, indexed by its start cell at the finest grid level whose cells are
    longer than the session. Finding the sessions adjacent to an order takes a few cells per level.
    """

    name = "customer_sessions"

    def __init__(self, shop: Shop, gap_minutes: int = 30):
        super().__init__(shop)
        self.gap_minutes = gap_minutes
        span_schema = (
            "customer_id bigint, first_time timestamp_ntz, last_time timestamp_ntz"
        )
        merge_by_order = merge_spans_by_key(*_SLOT_KEYS, "order_id")
        self.orders = self.live_table(
            "orders", f"slot bigint, {span_schema}, order_id bigint", merge_by_order
        )
        self.sessions = self.live_table(
            "sessions",
            f"cell bigint, {span_schema}, total_orders bigint, weight bigint",
            netted,
        )

    def stream(self) -> DataFrame:
        return get_dated_orders(self.rows(ORDERS)).select(
            time_bucket("order_time", self.gap_minutes).alias("slot"),
            "customer_id",
            "order_id",
            col("order_time").alias("first_time"),
            col("order_time").alias("last_time"),
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge the batch's orders into adjacent sessions, retracting the superseded sessions."""
        new_orders_df = self.orders.commit(batch_id, self.orders.fold(batch_df))
        slots_df = merge_spans_by_key(*_SLOT_KEYS)(new_orders_df)
        nearby_sessions_df = netted(
            self.sessions.matching(batch_id, _explode_nearby_cells(slots_df))
        )
        partials_df = union_all([nearby_sessions_df, slots_df])
        with cached(
            self._with_sessions(partials_df.select(*_PARTIAL_SESSION_COLUMNS))
        ) as partials_df:
            uncounted_df = self._gained_orders(partials_df, new_orders_df, batch_id)
            counts_df = union_all([partials_df.filter("is_trunk"), uncounted_df])
            merged_df = (
                counts_df.groupBy(*_SESSION_KEYS)
                .agg(*sum_columns("total_orders"))
                .toDF(*_PARTIAL_SESSION_COLUMNS)
            )
            retracted_df = partials_df.filter("is_stored").select(
                *_PARTIAL_SESSION_COLUMNS
            )
            self.sessions.commit(
                batch_id, self._filed(netted(build_changeset(retracted_df, merged_df)))
            )

    def result(self) -> DataFrame:
        return (
            self.sessions.read()
            .select(*_PARTIAL_SESSION_COLUMNS)
            .toDF(*_SESSION_KEYS, "total_orders")
        )

    def _with_sessions(self, partials_df: DataFrame) -> DataFrame:
        """Assign each partial session (a stored session or slot of new orders) to a merged session.

        Within a merged session, the stored session with the most orders is the base (`is_trunk`).
        """
        customer_window = Window.partitionBy("customer_id").orderBy("first_time")
        preceding_window = customer_window.rowsBetween(Window.unboundedPreceding, -1)
        session_window = Window.partitionBy("customer_id", "session_start")
        is_largest = (
            row_number().over(
                session_window.orderBy(desc("total_orders"), "first_time")
            )
            == 1
        )
        within_gap = f"first_time - time_before <= INTERVAL {self.gap_minutes} MINUTE"
        return (
            partials_df.withColumn(
                "time_before", F.max("last_time").over(preceding_window)
            )
            .withColumn("opens_at", expr(f"IF({within_gap}, NULL, first_time)"))
            .withColumn("session_start", F.max("opens_at").over(customer_window))
            .withColumn("is_stored", col("total_orders").isNotNull())
            .withColumn("is_trunk", col("is_stored") & is_largest)
            .withColumn("session_end", F.max("last_time").over(session_window))
            .drop("time_before", "opens_at")
        )

    def _gained_orders(
        self, partials_df: DataFrame, new_orders_df: DataFrame, batch_id: int
    ) -> DataFrame:
        """Return one row per session and order_id not already counted in its base session.

        The base session is only probed for the order ids of the other partial sessions. It is never
        scanned in full, because the session of a busy shared account can grow without bound.
        """
        slot = explode(sequence(*self._end_slots()))
        non_base_df = partials_df.filter("NOT is_trunk").withColumn("slot", slot)
        stored_orders_df = self.orders.matching(
            batch_id, non_base_df.filter("is_stored").select(*_SLOT_KEYS)
        )
        orders_df = union_all([new_orders_df, stored_orders_df])
        history_df = self.orders.matching(
            batch_id, orders_df.select("order_id", "customer_id")
        )
        base_sessions_df = self._filed(partials_df.filter("is_trunk"))
        nearby_cells_df = _explode_nearby_cells(
            history_df.withColumnRenamed("first_time", "time"), "order_id", "time"
        )
        counted_df = lookup_join(
            nearby_cells_df, base_sessions_df, ["cell", "customer_id"]
        )
        counted_df = counted_df.filter("time BETWEEN first_time AND last_time")
        return (
            lookup_join(orders_df, non_base_df, _SLOT_KEYS)
            .select(*_SESSION_KEYS, "order_id")
            .subtract(counted_df.select(*_SESSION_KEYS, "order_id"))
            .withColumn("total_orders", lit(1))
        )

    def _end_slots(self) -> list[Column]:
        return [
            time_bucket(column, self.gap_minutes)
            for column in ("first_time", "last_time")
        ]

    def _filed(self, sessions_df: DataFrame) -> DataFrame:
        """Add the `cell` column that indexes each session."""
        first_slot, last_slot = self._end_slots()
        level = f"IF(slots = 0, 0, ceil(length(bin(slots)) / {_LEVEL_BITS}))"
        with_slots_df = sessions_df.withColumns(
            {"slot": first_slot, "slots": last_slot - first_slot}
        )
        return with_slots_df.withColumn("cell", expr(_cell_id_sql("slot", level))).drop(
            "slot", "slots"
        )


def _cell_id_sql(slot: str, level: str) -> str:
    """Return SQL for the id of the cell containing `slot` at `level`, unique across levels."""
    return (
        f"{level} * {2**_CELL_BITS} + shiftright({slot}, int({level}) * {_LEVEL_BITS})"
    )


def _explode_nearby_cells(df: DataFrame, *columns: str) -> DataFrame:
    """Replicate each row to every cell that may index a session in or adjacent to its `slot`."""
    cells_sql = f"sequence({_cell_id_sql('slot - 1', 'level')} - 1, {_cell_id_sql('slot + 1', 'level')})"
    levels_df = df.withColumn("level", expr(f"explode(sequence(0, {_LEVELS - 1}))"))
    return levels_df.selectExpr(
        f"explode({cells_sql}) AS cell", "customer_id", *columns
    )
