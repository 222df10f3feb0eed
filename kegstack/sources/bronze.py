"""The bronze layer: raw JSON snapshots, one per run, named by run timestamp.

A snapshot is a file or a folder of part files. Each line holds one record or an array of records.
"""

from collections.abc import Sequence
from fnmatch import fnmatchcase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kegstack.functions.json_text import to_json_line
from kegstack.functions.times import parse_compact_timestamp, format_compact_timestamp
from kegstack.session import CONCURRENT_WRITER_OPTIONS, session_options
from kegstack.sources import files

# A snapshot is named bronze_layer_breweries_<yyyyMMddHHmmss>.json.
SNAPSHOT_PATTERN = "bronze_layer_breweries_*.json"

_PREFIX, _SUFFIX = SNAPSHOT_PATTERN.split("*")


def snapshot_name(snapshot_at: Column) -> Column:
    """Build the snapshot file name for a timestamp."""
    return F.concat(
        F.lit(_PREFIX), format_compact_timestamp(snapshot_at), F.lit(_SUFFIX)
    )


def snapshot_time(file_name: Column) -> Column:
    """Parse the timestamp from a snapshot file name, returning null if missing or invalid."""
    timestamp_length = F.length(file_name) - len(_PREFIX) - len(_SUFFIX)
    return parse_compact_timestamp(
        F.substring(file_name, len(_PREFIX) + 1, timestamp_length)
    )


def is_snapshot_name(file_name: Column) -> Column:
    """Check whether a file name matches the snapshot naming pattern."""
    return file_name.startswith(_PREFIX) & file_name.endswith(_SUFFIX)


def snapshot_names(spark: SparkSession, folder: str) -> list[str]:
    """List the snapshot names in a bronze folder, oldest first."""
    names = files.list_entries(spark, folder)
    return [name for name in names if fnmatchcase(name, SNAPSHOT_PATTERN)]


def list_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Return one ``file_name`` row per snapshot, including empty snapshots."""
    names = F.lit(snapshot_names(spark, folder)).cast("array<string>")
    entries_df = spark.range(1, numPartitions=1).select(F.explode(names).alias("entry"))
    return entries_df.select(_percent_decode(F.col("entry")).alias("file_name"))


def read_lines(
    spark: SparkSession,
    folder: str,
    *,
    multi_line: bool = False,
    missing_ok: bool = False,
) -> DataFrame:
    """Read all snapshots in a folder as rows of ``file_name`` and ``line_text``.

    With ``multi_line``, each file is read as a single row to support pretty-printed JSON.
    Raises ``FileNotFoundError`` if the folder has no snapshots, unless ``missing_ok`` is set.
    """
    names = snapshot_names(spark, folder)
    if not names and not missing_ok:
        raise FileNotFoundError(
            f"no snapshot matches {files.join(folder, SNAPSHOT_PATTERN)}"
        )
    return read_entries(spark, folder, names, multi_line)


def read_entries(
    spark: SparkSession, folder: str, entries: Sequence[str], multi_line: bool = False
) -> DataFrame:
    """Like ``read_lines``, but read only the given snapshots or paths from ``snapshot_files``."""
    paths = [files.escape_glob(files.join(folder, entry)) for entry in entries]
    return _with_file_name(spark.read.text(paths, wholetext=multi_line, lineSep="\n"))


def snapshot_files(spark: SparkSession, folder: str, name: str) -> list[str]:
    """List a snapshot's data files as paths relative to the bronze folder."""
    part_files = files.list_visible_entries(spark, files.join(folder, name))
    return (
        part_files
        if part_files == [name]
        else [files.join(name, part) for part in part_files]
    )


def stream_lines(
    spark: SparkSession,
    folder: str,
    *,
    multi_line: bool = False,
    batch_bytes: int = 1 << 40,
) -> DataFrame:
    """Stream the same rows as ``read_lines``, limiting each micro-batch to ``batch_bytes``."""
    reader = spark.readStream.option("maxBytesPerTrigger", batch_bytes)
    # By default, Spark skips files more than a week older than the newest file seen.
    reader = reader.option("maxFileAge", "36500d")
    pattern = files.join(folder, SNAPSHOT_PATTERN)
    return _with_file_name(reader.text(pattern, wholetext=multi_line, lineSep="\n"))


def add_files(lines_df: DataFrame, folder: str) -> list[str]:
    """Write rows of ``file_name`` and ``line_text`` to a folder and return the names added.

    A single job writes one folder of part files per name, so a large snapshot is spread across
    many tasks. Each folder is staged, then committed by a rename once complete. Existing names are
    left untouched, and characters that are invalid in paths are percent-encoded.
    """
    spark = lines_df.sparkSession
    staging_folder = files.make_transient_folder(spark, folder, "_incoming")
    is_new = ~F.col("file_name").isin(snapshot_names(spark, folder))
    write_files(lines_df.filter(is_new), staging_folder)

    added_names = []
    for name, path in list_written_files(spark, staging_folder).items():
        if not files.exists(spark, files.join(folder, name)):
            files.move(spark, path, files.join(folder, name))
            added_names.append(name)
    return added_names


def write_files(lines_df: DataFrame, folder: str) -> None:
    """Write ``line_text`` values to a staging folder, partitioned by ``file_name``."""
    writer = lines_df.select("file_name", "line_text").write
    with session_options(lines_df.sparkSession, CONCURRENT_WRITER_OPTIONS):
        writer.mode("append").partitionBy("file_name").text(folder)


def list_written_files(spark: SparkSession, folder: str) -> dict[str, str]:
    """Map each file name to the partition folder that ``write_files`` created for it."""
    entries = files.list_visible_entries(spark, folder)
    return {entry.partition("=")[2]: files.join(folder, entry) for entry in entries}


def add_records(records_df: DataFrame, folder: str, snapshot_at: Column) -> list[str]:
    """Write rows with all their columns as JSON snapshots, one per ``snapshot_at`` value."""
    lines_df = records_df.select(snapshot_name(snapshot_at), to_json_line("*")).toDF(
        "file_name", "line_text"
    )
    return add_files(lines_df, folder)


def _with_file_name(text_df: DataFrame) -> DataFrame:
    path = F.col("_metadata.file_path")
    base_name = F.substring_index(path, "/", -1)
    folder_name = F.substring_index(F.substring_index(path, "/", -2), "/", 1)
    name = F.when(is_snapshot_name(base_name), base_name).otherwise(folder_name)
    # Decode twice: the name is encoded once as part of a URI and once by add_files.
    decoded_name = F.when(name.contains("%"), _percent_decode(_percent_decode(name)))
    return text_df.select(
        F.coalesce(decoded_name, name).alias("file_name"),
        F.col("value").alias("line_text"),
    )


def _percent_decode(text: Column) -> Column:
    return F.coalesce(F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B"))), text)
