"""Preserve JSON content that Spark's parser would reformat or reject.

When reading values as strings, the parser turns ``1.50`` into ``1.5`` and ``1e400`` into
``"Infinity"``. It also rejects field names over 50,000 characters, and that limit is not
configurable. In the few affected inputs, these tokens are encoded as tagged strings before parsing
and restored afterwards. Neither rewrite makes invalid JSON valid.
"""

import re
from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql import functions as F

from kegstack.functions.binding import let

# Tags are random so that input data cannot forge them.
_TAG = uuid4().hex
_NUMBER_TAG, _NAME_TAG, _VALUE_TAG = (
    _TAG + kind for kind in ("number", "name", "value")
)

_MAX_NAME_LENGTH = 50_000
_PROBE_BYTES = 1_000
_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
_LOSSY_NUMBER = r"-0|-?\d++[.eE]"


def tag_numbers(text: Column, field_names: Sequence[str] | None) -> Column:
    """Encode numbers as tagged strings if a field may contain one that the parser would reformat.

    Only ``field_names`` are checked, or all fields if it is None.
    """
    lossy_pattern = rf"[:,\[]\s*+(?:{_LOSSY_NUMBER})"
    if field_names is not None:
        # A name containing an escape sequence could decode to any of the requested fields.
        name_pattern = rf'(?:"(?:{"|".join(map(re.escape, field_names))})|\\[^"\\]*+)"'
        lossy_pattern = rf"{name_pattern}\s*+:\s*+(?:[\[{{]|{_LOSSY_NUMBER})"
    next_number = rf'\G((?:[^"\d-]++|{_STRING})*+)({_NUMBER})(?=\s*+[,\]}}])'
    tagged = F.regexp_replace(text, next_number, f'$1"{_NUMBER_TAG}$2"')
    return F.when(text.rlike(lossy_pattern), tagged).otherwise(text)


def split_long_field_names(text: Column) -> Column:
    """Split each field with an oversized name into two tagged fields holding its name and value."""

    def has_long_string(data: Column) -> Column:
        # Any oversized string spans at least one full probe and contains no unescaped quote.
        starts = F.sequence(
            F.lit(1), F.length(data), F.lit(_MAX_NAME_LENGTH - _PROBE_BYTES)
        )
        probes = F.transform(
            starts, lambda start: F.substring(data, start, F.lit(_PROBE_BYTES))
        )
        return F.exists(probes, lambda probe: ~probe.cast("string").rlike(r'[^\\]"'))

    # Use half the limit because the parser counts some characters twice.
    long_name = rf'"(?:[^"\\]|\\.){{{_MAX_NAME_LENGTH // 2},}}+"\s*+:'
    next_long_name = rf'\G((?:[^"]++|(?!{long_name}){_STRING})*+)({_STRING})'
    tagged = F.regexp_replace(
        text, next_long_name, f'$1"{_NAME_TAG}":$2,"{_VALUE_TAG}"'
    )
    should_split = (F.octet_length(text) > _MAX_NAME_LENGTH) & let(
        text.cast("binary"), has_long_string
    )
    return F.when(should_split, tagged).otherwise(text)


def untag_value(value: Column) -> Column:
    """Restore a field's original text by undoing the number and field name tagging."""
    numbers_restored = F.regexp_replace(value, f'"?{_NUMBER_TAG}([^"]*)"?', "$1")
    restored = F.regexp_replace(numbers_restored, f'"{_NAME_TAG}":|,"{_VALUE_TAG}"', "")
    return F.when(value.contains(_TAG), restored).otherwise(value)


def untag_entries(record: Column) -> Column:
    """Return the original ``key`` and ``value`` of each field in a record parsed as a map."""

    def restore_entry(entry: Column, index: Column) -> Column:
        long_name = F.when(
            entry["key"] == _VALUE_TAG, F.get(F.map_values(record), index - 1)
        )
        name = F.coalesce(long_name, entry["key"])
        return F.struct(name.alias("key"), untag_value(entry["value"]).alias("value"))

    entries = F.transform(F.map_entries(record), restore_entry)
    return F.filter(entries, lambda entry: entry["key"] != _NAME_TAG)
