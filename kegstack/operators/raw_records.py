"""Parse raw JSON text into rows.

Field names are top-level and case-sensitive. Missing fields are null, and non-string values are
returned as JSON text. Each document is either parsed in full or rejected.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kegstack.fields import CURATED_FIELDS, text_schema
from kegstack.functions import json_text
from kegstack.functions.aggregates import sum_if
from kegstack.functions.binding import let
from kegstack.functions.json_text import (
    is_blank_line,
    is_json,
    parse_records,
    record_count,
)
from kegstack.settings import CurationSettings


def extract_records(
    lines: DataFrame,
    field_sources: Mapping[str, Sequence[str]] | None = None,
    keep: Sequence[str] = (),
    fields: Sequence[str] = CURATED_FIELDS,
) -> DataFrame:
    """Extract ``fields`` as strings from every record in ``line_text``, skipping corrupt lines.

    ``field_sources`` maps a renamed field to the JSON fields to try, in order. The columns in
    ``keep`` are passed through. Supports both batch and streaming DataFrames.
    """
    sources = {name: (field_sources or {}).get(name, [name]) for name in fields}
    json_fields = list(
        dict.fromkeys(field for fields in sources.values() for field in fields)
    )
    # JSON field names may contain dots or differ only in case, so they are unsafe as column names.
    aliases = {field: f"_field_{index}" for index, field in enumerate(json_fields)}
    records = parse_records(F.col("line_text"), text_schema(json_fields))
    return lines.select(*keep, F.inline(records).alias(*aliases.values())).select(
        *keep,
        *(
            F.coalesce(*map(aliases.get, fields)).alias(name)
            for name, fields in sources.items()
        ),
    )


def extract_configured_records(
    lines: DataFrame, curation: CurationSettings, keep: Sequence[str] = ()
) -> DataFrame:
    """Call ``extract_records`` with the fields and sources from the curation settings."""
    return extract_records(lines, curation.field_sources, keep, curation.fields)


class AddedField(NamedTuple):
    """An additional column extracted from the JSON value at a path of field names.

    ``data_type`` is 'string', 'bigint', 'double' or 'boolean', or 'array<...>' of one of these.
    """

    name: str
    path: tuple[str, ...]
    data_type: str


def extract_with_added_fields(
    lines: DataFrame, added_fields: Sequence[AddedField], keep: Sequence[str] = ()
) -> DataFrame:
    """Extract each record's curated fields, plus ``added_fields`` where the JSON type matches.

    Types are not coerced: the string ``"7"`` yields null for a bigint field.
    """
    names = list(
        dict.fromkeys([*CURATED_FIELDS, *(field.path[0] for field in added_fields)])
    )
    aliases = {name: f"_field_{index}" for index, name in enumerate(names)}
    records = parse_records(
        F.col("marked"), text_schema(map(json_text.marked_name, names))
    )

    def extract_text(name: str) -> Column:
        value = F.col(aliases[name])
        return F.coalesce(
            _cast_if_type_matches(value, "string"), json_text.unmark_json(value)
        ).alias(name)

    def extract_typed(field: AddedField) -> Column:
        value = reduce(
            json_text.marked_member, field.path[1:], F.col(aliases[field.path[0]])
        )
        return _cast_if_type_matches(value, field.data_type).alias(field.name)

    return (
        lines.withColumn("marked", json_text.mark_strings(F.col("line_text")))
        .select(*keep, F.inline(records).alias(*aliases.values()))
        .select(
            *keep, *map(extract_text, CURATED_FIELDS), *map(extract_typed, added_fields)
        )
    )


def parse_json_permissive(df: DataFrame, text_column: str) -> DataFrame:
    """Explode a JSON text column into one row per record, retaining corrupt input.

    Text that cannot be parsed yields one row with null curated fields, ``is_corrupt`` set and
    the original text in ``corrupt_record``.
    """
    schema = text_schema(CURATED_FIELDS)
    passthrough_columns = df.drop(text_column).columns
    is_corrupt = F.col("records").isNull()
    return (
        df.withColumn("records", parse_records(F.col(text_column), schema))
        .withColumn("is_corrupt", is_corrupt)
        .withColumn("corrupt_record", F.when(is_corrupt, F.col(text_column)))
        .select(
            *passthrough_columns,
            F.inline(F.coalesce("records", F.array(F.lit(None).cast(schema)))),
            "is_corrupt",
            "corrupt_record",
        )
    )


def drop_blank_lines(lines: DataFrame) -> DataFrame:
    """Drop blank lines, which count as neither records nor parse errors."""
    return lines.filter(~is_blank_line(F.col("line_text")))


def find_corrupt_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that cannot be parsed into records for silver, with a ``reason`` column.

    The reason is 'invalid_json', 'not_records', or 'too_deep' if an otherwise valid line has a
    curated field nested beyond the 1,000 levels that the parser can serialise.
    """
    text = F.col("line_text")
    reason = F.when(F.isnotnull(record_count(text)), "too_deep").when(
        is_json(text), "not_records"
    )
    return (
        drop_blank_lines(lines)
        .filter(parse_records(text, text_schema(CURATED_FIELDS)).isNull())
        .withColumn("reason", reason.otherwise("invalid_json"))
    )


def compare_non_snapshot_files(
    other_lines: DataFrame, snapshot_lines: DataFrame
) -> DataFrame:
    """Count each non-snapshot file's ``lines`` and ``records``, both total and unseen.

    A line and its records are unseen if no snapshot contains that line. The join key is the
    line's SHA-256 digest, which avoids shuffling the text.
    """
    text = F.col("line_text")
    digest = F.unhex(F.sha2(text, 256)).alias("digest")
    known_digests = (
        snapshot_lines.select(digest).distinct().withColumn("is_known", F.lit(True))
    )
    is_unseen = F.col("is_known").isNull()
    return (
        other_lines.select(
            "file_name", digest, F.coalesce(record_count(text), F.lit(0)).alias("held")
        )
        .groupBy("file_name", "digest")
        .agg(F.count("*").alias("lines"), F.sum("held").alias("records"))
        .join(known_digests, "digest", "left")
        .groupBy("file_name")
        .agg(
            F.sum("lines").alias("lines"),
            F.sum("records").alias("records"),
            sum_if(is_unseen, "lines").alias("unseen_lines"),
            sum_if(is_unseen, "records").alias("unseen_records"),
        )
    )


def _cast_if_type_matches(value: Column, data_type: str) -> Column:
    """Cast a value parsed from marked JSON to ``data_type``, or return null on a type mismatch."""
    if data_type.startswith("array<"):
        item_type = data_type.removeprefix("array<").removesuffix(">")
        items = F.transform(
            json_text.parse_marked_array(value),
            lambda item: _cast_if_type_matches(item, item_type),
        )
        return let(
            items, lambda arr: F.when(F.forall(arr, lambda item: item.isNotNull()), arr)
        )
    json_type = json_text.infer_json_type(value)
    if data_type == "string":
        return F.when(json_type == "string", json_text.unmark_string(value))
    expected_type = {"bigint": "number", "double": "number", "boolean": "boolean"}[
        data_type
    ]
    return F.when(json_type == expected_type, value.try_cast(data_type))
