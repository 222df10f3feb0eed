"""Ingest snapshots saved as a single JSON array into bronze as line-delimited JSON.

Spark reads a JSON document in one task, which must hold all of it in memory. Serializers format
every record the same way, though, so the text between two records, such as ``, {"id"``, can be the
text reader's line separator. Each task then reads its own byte range, and no text is shuffled.

The split is a heuristic, so it is validated: if every chunk is a list of complete records, together
they equal the document. Otherwise, e.g. when a nested list matches too, the file is read whole.
"""

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kegstack.functions.json_text import on_one_line, record_count
from kegstack.sources import bronze, files

_HEAD_BYTES = 1 << 20
_ARRAY_START_PATTERN = re.compile(rb'\s*\[\s*(\{\s*"\w+")')
_WHITESPACE = " \t\r\n"


@dataclass(frozen=True)
class IngestionResult:
    """The snapshots ``added``, and those ``refused`` for not being a JSON document of records."""

    added: list[str]
    refused: list[str]


def ingest_snapshots(
    spark: SparkSession, source_dir: str, bronze_dir: str
) -> IngestionResult:
    """Copy the snapshot files in ``source_dir`` that are missing from ``bronze_dir``.

    Records are unchanged apart from line breaks and indentation. Each file is ingested in full or
    not at all, and the source is not modified.
    """
    existing_names = set(bronze.snapshot_names(spark, bronze_dir))
    result = IngestionResult([], [])
    for name in sorted(set(bronze.snapshot_names(spark, source_dir)) - existing_names):
        path = files.join(source_dir, name)
        lines_df = split_array(spark, path) or _read_whole_document(spark, path)
        if lines_df is None:
            result.refused.append(name)
        else:
            snapshot_df = lines_df.select(F.lit(name), on_one_line(F.col("line_text")))
            result.added.extend(
                bronze.add_files(snapshot_df.toDF("file_name", "line_text"), bronze_dir)
            )
    return result


def split_array(spark: SparkSession, path: str) -> DataFrame | None:
    """Split a JSON array file into smaller arrays in ``line_text``, or return None if unsafe."""
    head = files.read_head(spark, path, _HEAD_BYTES)
    start_match = _ARRAY_START_PATTERN.match(head)
    separator_match = start_match and re.search(
        rb"\}\s*(,[ \t\r\n]*" + re.escape(start_match[1]) + b")", head
    )
    if not separator_match:
        return None

    chunk = F.trim("value", F.lit(_WHITESPACE))
    opens_array = chunk.startswith("[")
    closes_array = chunk.endswith("]")
    prefix = F.when(~opens_array, f"[{start_match[1].decode()}")
    suffix = F.when(~closes_array, "]")
    position = F.struct("_metadata.file_block_start", F.monotonically_increasing_id())
    chunks_df = spark.read.text(
        files.escape_glob(path), lineSep=separator_match[1].decode()
    ).select(
        "value",
        F.concat_ws("", prefix, chunk, suffix).alias("line_text"),
        position.alias("place"),
    )
    total_bytes = F.sum(F.octet_length("value")) + (F.count("*") - 1) * len(
        separator_match[1]
    )
    is_valid_split = (
        F.bool_and(F.ifnull(record_count(F.col("line_text")), F.lit(0)) > 0)
        & (F.count_if(opens_array) == 1)
        & (F.count_if(closes_array) == 1)
        & F.max_by(closes_array, "place")
        & (total_bytes == files.size_in_bytes(spark, path))
    )
    return (
        chunks_df.select("line_text")
        if chunks_df.agg(is_valid_split).first()[0]
        else None
    )


def _read_whole_document(spark: SparkSession, path: str) -> DataFrame | None:
    document_df = spark.read.text(files.escape_glob(path), wholetext=True).toDF(
        "line_text"
    )
    is_valid = record_count(F.col("line_text")).isNotNull()
    return None if document_df.filter(is_valid).isEmpty() else document_df
