"""Optimizer barriers. Spark does not push filters on a generator's output below the generator."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode


def with_pushdown_barrier(expensive_expr: Column) -> Column:
    """Block predicate pushdown so downstream filters reuse the column instead of recomputing it."""
    return explode(array(expensive_expr))


def enable_exchange_reuse(df: DataFrame) -> DataFrame:
    """Wrap `df` so that multiple branches of one query share a single shuffle.

    Spark reuses an exchange only for identical subplans. Predicate pushdown and column pruning
    would otherwise give each branch a different plan.
    """
    return df.selectExpr("inline(array(struct(*)))")
