"""Strict parsing of JSON text into records.

By default, Spark accepts single quotes and ignores anything after the first value, such as a second
record on the same line. Bronze needs each input classified as valid or invalid, so the text is
parsed inside an envelope: an object with one sentinel key before the text and one after it. Parsing
yields exactly these two keys only if the whole text is a single well-formed value.
"""

from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructType

from kegstack.fields import text_schema
from kegstack.functions import json_tags
from kegstack.functions.binding import let

RECORD_MAP_TYPE = MapType(StringType(), StringType())
UNLIMITED_JSON_OPTIONS = dict.fromkeys(
    ["maxNestingDepth", "maxNumLen", "maxStringLen"], str(2**31 - 1)
)

_STRICT_JSON_OPTIONS = {
    **UNLIMITED_JSON_OPTIONS,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}
# Sentinel keys are random so that input data cannot forge them.
_ENVELOPE_KEYS = [uuid4().hex, uuid4().hex]
_WHITE_SPACE = " \t\r\n"
# The closing quote is optional to avoid rescanning a truncated string from each quote inside it.
_REST_OF_STRING = r'([^"\\]*+(?:\\.[^"\\]*+)*+"?)'
_STRING_MARKER = "'"


def parse_records(
    text: Column, record_type: StructType | MapType, exact_numbers: bool = True
) -> Column:
    """Parse a JSON object or array of objects into an array of records; null for any other text.

    A record is a struct of string fields, or ``RECORD_MAP_TYPE``. Non-string values are returned as
    JSON text, and ``exact_numbers`` preserves the original number formatting. The parser cannot
    serialise a value nested over 1,000 levels deep, so requesting one also returns null.

    ``text`` is evaluated more than once, so project an expensive expression to a column first.
    """
    names = record_type.names if isinstance(record_type, StructType) else None
    if names == []:
        return let(
            json_tags.split_long_field_names(text), lambda x: _records(x, record_type)
        )

    def restore_record(record: Column) -> Column:
        if names is None:
            return let(json_tags.untag_entries(record), _map_from_entries_keep_last)
        # Access fields by position because their names may differ only in case.
        positions = [str(position) for position in range(len(names))]
        values = (
            record.cast(text_schema(positions))[position] for position in positions
        )
        return F.struct(
            *(json_tags.untag_value(v).alias(name) for v, name in zip(values, names))
        )

    def parse(preprocessed: Column) -> Column:
        is_tagged = F.octet_length(preprocessed) > F.octet_length(text)
        return let(
            _records(preprocessed, record_type),
            lambda records: F.when(
                is_tagged, F.transform(records, restore_record)
            ).otherwise(records),
        )

    preprocessed = json_tags.split_long_field_names(text)
    if exact_numbers:
        preprocessed = let(preprocessed, lambda x: json_tags.tag_numbers(x, names))
    return let(preprocessed, parse)


def record_count(text: Column) -> Column:
    """Count the records in the text; null unless it is an object or an array of objects."""
    return F.array_size(parse_records(text, StructType()))


def is_json(text: Column) -> Column:
    """Check whether the text is exactly one JSON value of any type."""
    return F.coalesce(
        _is_single_json_value(_parse_in_envelope(text, StringType())), F.lit(False)
    )


def is_blank_line(text: Column) -> Column:
    """Check whether a line is empty or contains only spaces and tabs."""
    return F.ltrim(text, F.lit(" \t")) == ""


def on_one_line(text: Column) -> Column:
    """Strip line breaks and indentation from valid JSON, preserving every value byte for byte."""
    has_newlines = text.contains("\n") | text.contains("\r")
    return F.when(
        has_newlines, F.regexp_replace(text, r"[\r\n][ \t\r\n]*", "")
    ).otherwise(text)


def to_json_line(*columns: str) -> Column:
    """Serialise the columns as one JSON object, keeping null fields and microsecond precision."""
    options = {
        "ignoreNullFields": "false",
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    }
    return F.to_json(F.struct(*columns), options)


def mark_strings(text: Column) -> Column:
    """Prefix every JSON string, including field names, with a marker.

    Without a schema, values are parsed as strings, so the string ``"7"`` and the number ``7`` would
    otherwise be indistinguishable. ``unmark_string`` removes the marker.
    """
    return F.regexp_replace(text, f'"{_REST_OF_STRING}', f'"{_STRING_MARKER}$1')


def unmark_string(string: Column) -> Column:
    """Strip the marker from a field name or string value parsed from marked JSON."""
    return F.substr(string, F.lit(2))


def unmark_json(value: Column) -> Column:
    """Convert an array or object parsed from marked JSON back to plain JSON text."""
    return F.regexp_replace(value, f'"{_STRING_MARKER}{_REST_OF_STRING}', '"$1')


def deduplicate_fields(record: Column) -> Column:
    """Deduplicate the keys of a record parsed as a map, keeping the last value for each."""
    deduped = _map_from_entries_keep_last(F.map_entries(record))
    return F.when(_has_duplicates(F.map_keys(record)), deduped).otherwise(record)


def marked_name(name: str) -> str:
    """Return a field name as it appears in marked JSON."""
    return _STRING_MARKER + name


def marked_member(value: Column, name: str) -> Column:
    """Extract a field from a marked JSON object; null if the value is not an object."""
    fields = F.from_json(
        value, text_schema([marked_name(name)]), UNLIMITED_JSON_OPTIONS
    )
    return F.when(infer_json_type(value) == "object", fields[marked_name(name)])


def parse_marked_array(value: Column) -> Column:
    """Parse a marked JSON array into its elements; null if the value is not an array."""
    return F.when(
        infer_json_type(value) == "array",
        F.from_json(value, "array<string>", UNLIMITED_JSON_OPTIONS),
    )


def infer_json_type(value: Column) -> Column:
    """Infer the JSON type of a value parsed from marked JSON; null for a JSON null."""
    return (
        F.when(value.startswith(_STRING_MARKER), "string")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .when(value.isNotNull(), "number")
    )


def _records(text: Column, record_type: DataType) -> Column:
    is_object = F.ltrim(text, F.lit(_WHITE_SPACE)).startswith("{")
    array_text = F.when(is_object, F.concat(F.lit("["), text, F.lit("]"))).otherwise(
        text
    )

    def unwrap(parsed: Column) -> Column:
        records = F.get(F.map_values(parsed["envelope"]), 0)
        has_valid_shape = F.when(is_object, F.size(records) == 1).otherwise(
            F.forall(records, lambda record: record.isNotNull())
        )
        return F.when(_is_single_json_value(parsed) & has_valid_shape, records)

    return let(_parse_in_envelope(array_text, ArrayType(record_type)), unwrap)


def _map_from_entries_keep_last(entries: Column) -> Column:
    def deduplicate_entries(keys: Column) -> Column:
        def is_last_occurrence(entry: Column, index: Column) -> Column:
            return ~F.array_contains(
                F.slice(keys, index + 2, F.size(keys)), entry["key"]
            )

        return F.when(
            _has_duplicates(keys), F.filter(entries, is_last_occurrence)
        ).otherwise(entries)

    return F.map_from_entries(let(entries["key"], deduplicate_entries))


def _has_duplicates(keys: Column) -> Column:
    return F.size(F.array_distinct(keys)) < F.size(keys)


def _parse_in_envelope(text: Column, value_type: DataType) -> Column:
    schema = (
        StructType()
        .add("envelope", MapType(StringType(), value_type))
        .add("error", "string")
    )
    start_key, end_key = _ENVELOPE_KEYS
    wrapped = F.concat(
        F.lit(f'{{"envelope":{{"{start_key}":'), text, F.lit(f',"{end_key}":null}}}}')
    )
    return F.from_json(wrapped, schema, _STRICT_JSON_OPTIONS)


def _is_single_json_value(parsed: Column) -> Column:
    return parsed["error"].isNull() & (
        F.map_keys(parsed["envelope"]) == F.lit(_ENVELOPE_KEYS)
    )
