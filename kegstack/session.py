"""Spark session creation and configuration."""

import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Let adaptive query execution split skewed join partitions, even if it adds a shuffle.
SKEW_OPTIONS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

# For writes with few output partitions: keep one file open per partition to avoid a sort.
CONCURRENT_WRITER_OPTIONS = {"spark.sql.maxConcurrentOutputFileWriters": "32"}

_REDACTION_REGEX_KEY = "spark.sql.redaction.options.regex"

_DEFAULT_OPTIONS = {
    **SKEW_OPTIONS,
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column expression slows plan building severalfold.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def open_session(
    app_name: str,
    storage_options: Mapping[str, str] | None = None,
    spark_options: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a Spark session with the library defaults and the given storage options.

    Set the master and executor resources through ``spark-submit`` or ``spark_options``.
    """
    options = {**_DEFAULT_OPTIONS, **(spark_options or {})}
    spark = SparkSession.builder.appName(app_name).config(map=options).getOrCreate()
    apply_storage_options(spark, storage_options or {})
    return spark


def apply_storage_options(spark: SparkSession, options: Mapping[str, str]) -> None:
    """Set Hadoop file system options, such as ``fs.s3a.endpoint``, for subsequent reads and writes.

    A running session copies its keys into the Hadoop configuration verbatim, so the
    ``spark.hadoop.`` prefix, which only applies at startup, is stripped. Any value may be a secret
    regardless of its key, so each key is first marked for redaction from Spark's event log.
    """
    for key, value in options.items():
        hadoop_key = key.removeprefix("spark.hadoop.")
        redaction_regex = spark.conf.get(_REDACTION_REGEX_KEY)
        if (pattern := f"|^{re.escape(hadoop_key)}$") not in redaction_regex:
            spark.conf.set(_REDACTION_REGEX_KEY, redaction_regex + pattern)
        spark.conf.set(hadoop_key, value)


@contextmanager
def session_options(spark: SparkSession, options: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session options, restoring the previous values on exit."""
    previous_options = {key: spark.conf.get(key, None) for key in options}
    try:
        for key, value in options.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_options.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
