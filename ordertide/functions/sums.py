"""Sum aggregates that preserve column names, so partial totals can be re-aggregated."""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def sum_columns(*columns: str) -> list[Column]:
    """Sum each column, returning null if it has no non-null values."""
    return [expr(f"sum({column}) AS {column}") for column in columns]


def weighted_sum_columns(*columns: str) -> list[Column]:
    """Like `sum_columns`, but weight each row by its `copies` column."""
    return [expr(f"sum({column} * copies) AS {column}") for column in columns]


def sum_or_zero(column: str) -> Column:
    """Sum a column, returning 0 if it has no non-null values."""
    return expr(f"coalesce(sum({column}), 0) AS {column}")
