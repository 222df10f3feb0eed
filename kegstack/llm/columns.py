"""Column helpers for operators that must support arbitrary extra input columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with existing columns, ignoring case."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add each struct field as a top-level column, replacing any column of the same name."""
    temp_col = unique_column_name(df, "_fields")
    df = df.withColumn(temp_col, struct)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: F.col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def row_key() -> Column:
    """Build a compact join key that distinguishes documents even with null or duplicate ids."""
    return F.struct(F.xxhash64("doc_id").alias("id"), F.xxhash64("text").alias("text"))


def count_below(sorted_array: Column, limit: Column) -> Column:
    """Count the elements of a sorted array that are less than ``limit``, using binary search."""

    def advance(acc: Column, exponent: Column) -> Column:
        candidate = acc + F.call_function("shiftleft", F.lit(1), exponent)
        return F.when(F.get(sorted_array, candidate - 1) < limit, candidate).otherwise(
            acc
        )

    max_exponent = F.log2(F.size(sorted_array) + 1).cast("int")
    return F.aggregate(F.sequence(max_exponent, F.lit(0)), F.lit(0), advance)
