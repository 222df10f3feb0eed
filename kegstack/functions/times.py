"""Helpers for ``timestamp_ntz`` values. None of them depends on the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

_COMPACT_TIMESTAMP = r"\A(?!0000)(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d)\z"


def time_literal(moment: datetime | None) -> Column:
    """Convert a naive ``datetime`` to a ``timestamp_ntz`` literal."""
    return F.lit(moment.isoformat() if moment else None).cast("timestamp_ntz")


def format_compact_timestamp(moment: Column) -> Column:
    """Format a timestamp as ``yyyyMMddHHmmss``."""
    return F.translate(F.substring_index(moment.cast("string"), ".", 1), "-: ", "")


def parse_compact_timestamp(text: Column) -> Column:
    """Parse a ``yyyyMMddHHmmss`` timestamp, returning null if it is invalid."""
    iso_text = F.regexp_replace(text, _COMPACT_TIMESTAMP, "$1-$2-$3 $4:$5:$6")
    return F.when(text.rlike(_COMPACT_TIMESTAMP), iso_text.try_cast("timestamp_ntz"))


def seconds_between(start_col: str, end_col: str) -> Column:
    """Return the elapsed time from ``start_col`` to ``end_col`` in fractional seconds."""
    return (F.col(end_col) - F.col(start_col)).cast("decimal(18, 6)").cast("double")
