"""Apply Python functions to Arrow batches in chunks to bound each task's memory usage."""

import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

BATCH_BYTES = 4 << 20
CHUNK_BYTES = 1 << 20
OUTPUT_ROWS = 5_000

_BATCH_BYTES_OPTION = "spark.sql.execution.arrow.maxBytesPerBatch"

Group = dict[str, np.ndarray]


def map_texts(
    func: Callable[..., Sequence | pa.Array],
    return_type: str,
    text: Column | str,
    *extra_cols: Column | str,
    portion_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF, returning a column of ``return_type``.

    ``func`` takes a list of UTF-8 byte strings totalling about ``portion_bytes``, plus one list per
    extra column. Null texts are passed as empty, and a text is never split across chunks.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def process_batch(*columns: pa.Array) -> pa.Array:
        results = [pa.array([], arrow_type)]
        with returning_memory():
            for row_slice, texts in iter_text_chunks(columns[0], portion_bytes):
                extra_args = [column[row_slice].to_pylist() for column in columns[1:]]
                results.append(pa.array(func(texts, *extra_args), arrow_type))
            return pa.concat_arrays(results)

    add_package_to_worker_path()
    limit_batch_bytes()
    # Mark the UDF nondeterministic so Spark does not re-evaluate it for each filter on its result.
    return F.arrow_udf(process_batch, return_type).asNondeterministic()(
        text, *extra_cols
    )


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[Group], Iterable[tuple]],
    output_ddl: str,
) -> DataFrame:
    """Apply ``func`` to each group, passed as one array per column, and return the rows it yields.

    Keys must be non-null integers, and the caller must keep every group small. Unlike
    ``applyInArrow``, this sends thousands of tiny groups to Python in one batch.
    """
    schema = arrow_schema(output_ddl)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        with returning_memory():
            for group in _iter_groups(batches, keys):
                buffer.extend(func(group))
                if len(buffer) >= OUTPUT_ROWS:
                    yield record_batch(buffer, schema)
                    buffer = []
            yield record_batch(buffer, schema)

    add_package_to_worker_path()
    limit_batch_bytes()
    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(process_partition, output_ddl)
    )


def iter_text_chunks(
    texts: pa.Array, chunk_bytes: int
) -> Iterator[tuple[slice, list[bytes]]]:
    """Yield the row slice and texts of each chunk of about ``chunk_bytes``. Nulls become empty."""
    texts = texts.cast(pa.large_binary())
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    chunk_ids = (np.cumsum(sizes) - sizes) // chunk_bytes
    for start, stop in pairwise(
        [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)), len(texts)]
    ):
        yield slice(start, stop), [
            text or b"" for text in texts[start:stop].to_pylist()
        ]


def arrow_schema(ddl: str) -> pa.Schema:
    """The Arrow form of a schema such as ``"id bigint, text string"``."""
    return to_arrow_schema(DataType.fromDDL(ddl))


def record_batch(rows: Sequence[tuple], schema: pa.Schema) -> pa.RecordBatch:
    """Build an Arrow record batch from tuples."""
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(schema)))


def limit_batch_bytes() -> None:
    """Limit Arrow batches sent to Python to ``BATCH_BYTES``, unless the session sets its own limit.

    Each batch is copied several times off-heap, and Spark's default is 64 MB. The option stays set
    because it is only read when the caller executes the plan. Rows are never split.
    """
    conf = SparkSession.active().conf
    if conf.get(_BATCH_BYTES_OPTION, None) is None:
        conf.set(_BATCH_BYTES_OPTION, str(BATCH_BYTES))


@contextmanager
def returning_memory() -> Iterator[None]:
    """Release the worker's unused memory to the operating system when the block exits.

    Spark reuses its workers, and the NumPy and Arrow allocators each retain their peak allocation
    across tasks. Inside the block both use the system allocator, so each can reuse memory freed by
    the other.
    """
    default_pool = pa.default_memory_pool()
    system_pool = pa.system_memory_pool()
    pa.set_memory_pool(system_pool)
    try:
        yield
    finally:
        pa.set_memory_pool(default_pool)
        default_pool.release_unused()
        system_pool.release_unused()


def add_package_to_worker_path() -> None:
    """Add this package's location to the workers' ``PYTHONPATH`` in local mode.

    On a cluster the package is installed, or shipped with ``--py-files``.
    """
    sc = SparkSession.active().sparkContext
    root = str(Path(__file__).resolve().parents[2])
    paths = sc.environment.get("PYTHONPATH", "").split(os.pathsep)
    if sc.master.startswith("local") and root not in paths:
        sc.environment["PYTHONPATH"] = os.pathsep.join(filter(None, [*paths, root]))


def _iter_groups(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[Group]:
    """Yield groups of consecutive rows with equal keys.

    The last group of each batch is buffered because it may continue in the next batch.
    """
    pending: Group = {}
    for batch in filter(len, batches):
        columns = {
            name: batch[name].to_numpy(zero_copy_only=False)
            for name in batch.schema.names
        }
        if pending:
            columns = {
                name: np.concatenate([pending[name], columns[name]]) for name in columns
            }
        key_changed = np.any(
            [columns[key][1:] != columns[key][:-1] for key in keys], axis=0
        )
        starts = [0, *(np.flatnonzero(key_changed) + 1).tolist()]
        for start, stop in pairwise(starts):
            yield {name: values[start:stop] for name, values in columns.items()}
        pending = {
            name: values[starts[-1] :].copy() for name, values in columns.items()
        }
    if pending:
        yield pending
