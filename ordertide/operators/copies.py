"""Represent duplicates as one row with a count, so joins multiply counts instead of rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit


def deduplicate_with_counts(df: DataFrame, *columns: str) -> DataFrame:
    """Return each distinct combination of `columns` with its row count in `copies`."""
    return df.groupBy(*columns).agg(expr("count(*) AS copies"))


def with_unit_counts(df: DataFrame) -> DataFrame:
    """Set `copies` to 1 on every row, avoiding a shuffle for rows that will be aggregated anyway."""
    return df.withColumn("copies", lit(1))
