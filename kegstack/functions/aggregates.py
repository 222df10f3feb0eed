"""Aggregates over pre-aggregated counts. Both support partial aggregation before the shuffle."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def sum_if(condition: Column, column: str) -> Column:
    """Sum a column over the rows that match a condition, or return 0 if none match."""
    return F.sum(F.when(condition, F.col(column)).otherwise(0))


def most_frequent(value_col: str, count_col: str) -> Column:
    """Return the non-null value with the highest count, breaking ties in code point order."""
    return F.min(
        F.when(F.isnotnull(value_col), F.struct(-F.col(count_col), value_col))
    )[value_col]
