"""Null-safe, skew-tolerant joins and set operations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join using null-safe equality, keeping one copy of each join key column."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), condition).drop(
        *aliases.values()
    )


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each row.

    A window function would process each group in a single task. This pre-aggregates before the
    shuffle and joins the result back, so a skewed group can be split across tasks.
    """
    return join_null_safe(df, df.groupBy(*keys).agg(*aggregates), keys)


def except_all_chunked(
    left: DataFrame, right: DataFrame, chunk: int = 100_000
) -> DataFrame:
    """Return the multiset difference ``left EXCEPT ALL right``.

    ``exceptAll`` generates all copies of a row in a single task. This distributes them in chunks.
    """
    copies = F.col("_copies")
    chunk_start = F.col("_first")
    return (
        left.withColumn("_copies", F.lit(1))
        .unionByName(right.withColumn("_copies", F.lit(-1)))
        .groupBy(*left.columns)
        .agg(F.sum(copies).alias("_copies"))
        .filter(copies > 0)
        .withColumn("_first", F.explode(F.sequence(F.lit(1), copies, F.lit(chunk))))
        .repartition(
            left.sparkSession.sparkContext.defaultParallelism,
            *left.columns,
            chunk_start,
        )
        .withColumn(
            "_copy",
            F.explode(
                F.sequence(chunk_start, F.least(chunk_start + chunk - 1, copies))
            ),
        )
        .select(*left.columns)
    )
