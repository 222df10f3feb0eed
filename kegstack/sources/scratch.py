"""Intermediate results, kept in the shared folder named by ``spark.checkpoint.dir``.

They are written as Parquet tables. That cuts the lineage, outlives the loss of any executor and
tells the planner their true size. The folders made here go when the application ends.
"""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from kegstack.session import SKEW_OPTIONS, session_options
from kegstack.sources import files

BROADCAST_LIMIT_BYTES = 32 << 20

Stage = Callable[[DataFrame], DataFrame]

# A step's shuffle files are no longer needed once its result is materialised.
_FREE_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


def make_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty scratch folder accessible to all executors."""
    return files.make_transient_folder(
        spark, _scratch_root(spark), f"kegstack-{purpose}"
    )


def make_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return an unused path in a new scratch folder, for writers that fail if the path exists."""
    return files.join(make_scratch_folder(spark, purpose), purpose)


def materialise(rows: DataFrame, purpose: str) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, so it is computed only once."""
    return _store(rows, make_scratch_folder(rows.sparkSession, purpose))


def materialise_lookup(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialise a lookup table with few rows per key, for joining to potentially skewed data.

    The table is broadcast if its in-memory size is within the limit. Otherwise the join shuffles
    two plain scans, the plan shape that lets adaptive query execution split skewed partitions.
    """
    path = make_scratch_folder(rows.sparkSession, purpose)
    lookup_df = _store(rows, path)
    can_broadcast = (
        files.size_in_bytes(rows.sparkSession, path) <= BROADCAST_LIMIT_BYTES
        and size_in_memory(lookup_df) <= BROADCAST_LIMIT_BYTES
    )
    return F.broadcast(lookup_df) if can_broadcast else lookup_df


def size_in_memory(rows: DataFrame) -> int:
    """Estimate the uncompressed size in bytes: 8 per value, plus string and binary lengths."""
    return rows.select(F.sum(_value_bytes(F.struct("*"), rows.schema))).first()[0] or 0


@contextmanager
def workspace(spark: SparkSession, purpose: str) -> Iterator[Stage]:
    """Yield a function that materialises large temporary tables, which are deleted on exit.

    Any result needed after the block must be passed to ``materialise`` inside it.
    """
    table_ids = count()
    with (
        files.temporary_folder(
            spark, _scratch_root(spark), f"kegstack-{purpose}"
        ) as folder,
        session_options(spark, _FREE_SHUFFLES),
    ):
        yield lambda rows: _store(rows, files.join(folder, str(next(table_ids))))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame and unpersist it on exit. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _store(rows: DataFrame, path: str) -> DataFrame:
    with session_options(rows.sparkSession, SKEW_OPTIONS):
        rows.write.mode("append").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _value_bytes(value: Column, kind: DataType) -> Column:
    def sum_element_bytes(elements: Column, element_type: DataType) -> Column:
        return F.aggregate(
            elements, zero, lambda acc, x: acc + _value_bytes(x, element_type)
        )

    payload_bytes = zero = F.lit(0).cast("bigint")
    if isinstance(kind, StringType | BinaryType):
        payload_bytes = F.octet_length(value)
    elif isinstance(kind, StructType):
        payload_bytes = sum(
            (_value_bytes(value[field.name], field.dataType) for field in kind), zero
        )
    elif isinstance(kind, ArrayType):
        payload_bytes = sum_element_bytes(value, kind.elementType)
    elif isinstance(kind, MapType):
        keys = F.map_keys(value)
        values = F.map_values(value)
        payload_bytes = sum_element_bytes(keys, kind.keyType) + sum_element_bytes(
            values, kind.valueType
        )
    return F.coalesce(payload_bytes, zero) + 8


def _scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="kegstack-"))
    return sc.getCheckpointDir()
