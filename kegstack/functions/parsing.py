"""Strict string conversions. Invalid values become null and never fail a job.

Spark's casts accept more than the directory's formats (``NaN``, exponents, a bare year), so each
conversion validates the format first.
"""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL = r"\A[+-]?\d+(?:\.\d+)?\z"
_INTEGER = r"\A[+-]?\d+\z"
_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME = r"T\d\d:\d\d:\d\d(?:\.\d{1,6})?"
_ZONE = r"(?:Z|[+-](?:(?:0\d|1[0-7]):[0-5]\d|18:00))"


def plain_decimal(text: Column | str) -> Column:
    """Parse a double from an optional sign, digits and an optional fractional part."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(_DECIMAL), trimmed.try_cast("double"))


def plain_integer(text: Column | str, kind: str = "int") -> Column:
    """Parse an int or bigint from an optional sign and digits."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(_INTEGER), trimmed.try_cast(kind))


def plain_boolean(text: Column | str) -> Column:
    """Parse a boolean, accepting only ``true`` or ``false``."""
    trimmed = F.trim(text)
    return F.when(trimmed.isin("true", "false"), trimmed == "true")


def utc_time(text: Column | str) -> Column:
    """Parse an ISO date (as midnight) or ISO timestamp with offset into a UTC ``timestamp_ntz``."""
    trimmed = F.trim(text)
    with_offset = F.when(trimmed.rlike(rf"\A{_DATE}{_TIME}{_ZONE}\z"), trimmed).when(
        trimmed.rlike(rf"\A{_DATE}\z"), F.concat(trimmed, F.lit("T00:00:00Z"))
    )
    micros = F.unix_micros(with_offset.try_cast("timestamp"))
    return F.lit("1970-01-01").cast("timestamp_ntz") + micros * F.expr(
        "INTERVAL 1 MICROSECOND"
    )


# Converters from a string column to each data type supported in silver.
CONVERTERS: Mapping[str, Callable[[str], Column]] = {
    "string": F.col,
    "int": plain_integer,
    "bigint": partial(plain_integer, kind="bigint"),
    "double": plain_decimal,
    "boolean": plain_boolean,
    "timestamp_ntz": utc_time,
}
