"""Running aggregates over groups that may be too large for a single task.

A window function sends each group, or the whole table, to a single task. This module first
range-partitions the data into evenly sized slices. Windows run within each slice, and only
per-slice partial aggregates are broadcast to the others.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, lit, spark_partition_id

from ordertide.session import materialize


class RunningAggregate(NamedTuple):
    """An aggregate of the SQL expression `value` over a group's preceding or following rows.

    `merge` is a SQL template that combines two partial results, either of which may be null.
    """

    aggregate: str
    merge: str
    value: str
    after: bool = False

    def over(
        self, value_sql: str, partition_cols: Sequence[str], order_cols: Sequence[str]
    ) -> str:
        # Reverse the sort for following rows: a frame ending at UNBOUNDED FOLLOWING is recomputed
        # for every row, while a growing frame is evaluated incrementally.
        order_sql = ", ".join(
            f"{column} {'DESC' if self.after else 'ASC'}" for column in order_cols
        )
        partition_sql = (
            f"PARTITION BY {', '.join(partition_cols)}" if partition_cols else ""
        )
        frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        return f"{self.aggregate}({value_sql}) OVER ({partition_sql} ORDER BY {order_sql} {frame})"


def sum_before(value_sql: str) -> RunningAggregate:
    """Sum over the preceding rows, giving 0 for the first row. Pass "1" to count them."""
    return RunningAggregate("sum", "coalesce({}, 0) + coalesce({}, 0)", value_sql)


def sum_after(value_sql: str) -> RunningAggregate:
    """Sum over the following rows, giving 0 for the last row."""
    return sum_before(value_sql)._replace(after=True)


def max_before(value_sql: str) -> RunningAggregate:
    """Take the max over preceding rows. Acts as `lag` for a struct starting with the sort key."""
    return RunningAggregate("max", "greatest({}, {})", value_sql)


def min_after(value_sql: str) -> RunningAggregate:
    """Take the min over following rows. Acts as `lead` for a struct starting with the sort key."""
    return RunningAggregate("min", "least({}, {})", value_sql, after=True)


@dataclass(frozen=True)
class Sorted:
    """Materialized, range-partitioned `rows` whose `slice` ids increase with (`group`, *`order`)."""

    rows: DataFrame
    order: Sequence[str]
    group: Sequence[str]
    is_split: bool

    @classmethod
    def of(
        cls, df: DataFrame, order_cols: Sequence[str], group_cols: Sequence[str] = ()
    ) -> "Sorted":
        """Range-partition `df` in ascending order of the given columns, which must not be null.

        Range boundaries are sampled, so the result is materialized: every downstream step and
        every task retry must see the same slices.
        """
        partitioned_df = df.repartitionByRange(*group_cols, *order_cols).withColumn(
            "slice", spark_partition_id()
        )
        materialized_df = materialize(partitioned_df)
        return cls(
            materialized_df,
            order_cols,
            group_cols,
            is_split=len(materialized_df.inputFiles()) > 1,
        )

    def keeping(self, filtered_df: DataFrame) -> "Sorted":
        """Return a copy holding a subset of the `scan` output, reusing its existing slice ids."""
        return replace(
            self, rows=materialize(filtered_df) if self.is_split else filtered_df
        )

    def scan(self, **aggregates: RunningAggregate) -> DataFrame:
        """Return the rows with one additional column per running aggregate."""
        partition_cols = ["slice", *self.group]
        if self.is_split:
            # At most two groups per slice span a slice boundary, which bounds the broadcast size.
            df = self.rows.join(
                broadcast(self._from_other_slices(aggregates)), partition_cols, "left"
            )
        else:
            df = self.rows.withColumns(
                {f"far_{name}": lit(None) for name in aggregates}
            )
        agg_exprs = []
        for name, agg in aggregates.items():
            local_sql = agg.over(agg.value, partition_cols, self.order)
            agg_exprs.append(f"{agg.merge.format(local_sql, f'far_{name}')} AS {name}")
        return df.selectExpr(*self.rows.columns, *agg_exprs)

    def _from_other_slices(
        self, aggregates: Mapping[str, RunningAggregate]
    ) -> DataFrame:
        """Compute the partial aggregates from other slices for each slice's first and last group."""
        df = self.rows
        partition_cols = ["slice", *self.group]
        if self.group:
            key = f"struct({', '.join(self.group)})"
            boundary_groups = df.groupBy("slice").agg(
                expr(f"inline(array(min({key}), max({key})))")
            )
            df = df.join(broadcast(boundary_groups), partition_cols, "semi")
        partial_aggs = df.groupBy(*partition_cols).agg(
            *(
                expr(f"{agg.aggregate}({agg.value}) AS {name}")
                for name, agg in aggregates.items()
            )
        )
        cross_slice_exprs = (
            f"{agg.over(name, self.group, ['slice'])} AS far_{name}"
            for name, agg in aggregates.items()
        )
        return partial_aggs.selectExpr(*partition_cols, *cross_slice_exprs)


def top_per_group(
    df: DataFrame,
    group_col: str,
    order_cols: Sequence[Column],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the top `limit` rows of each group, numbered from 1 in `rank_col`.

    Spark applies the per-group limit in each task before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(group_col).orderBy(*order_cols))
    return df.withColumn(rank_col, row_number).filter(f"{rank_col} <= {limit}")
