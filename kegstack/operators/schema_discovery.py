"""Schema inference and drift detection for snapshots with no declared schema."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    LongType,
    NullType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from kegstack.fields import CURATED_FIELDS, text_schema
from kegstack.functions.json_text import (
    RECORD_MAP_TYPE,
    UNLIMITED_JSON_OPTIONS,
    infer_json_type,
    deduplicate_fields,
    parse_records,
    record_count,
    unmark_string,
    unmark_json,
    mark_strings,
)
from kegstack.operators.snapshots import build_run_calendar
from kegstack.sources.scratch import materialise

OTHER_FIELDS = "other_fields"
TYPED_COLUMNS = 500

# Size limits for typed columns. A field that exceeds any of them is kept as text instead.
_MAX_NAME_LENGTH = 255
_MAX_SHAPES_LENGTH = 1 << 20
_MAX_MERGED_SHAPE_LENGTH = 4_096
_MAX_NESTED_PARTS = 32

_SCALAR_TYPES = {
    "bigint": LongType(),
    "decimal": DecimalType(38, 0),
    "double": DoubleType(),
    "boolean": BooleanType(),
    "string": StringType(),
}
_QUOTED_NAME_OR_OBJECT = re.compile(r"(`[^`]*`)|OBJECT<")


def infer_field_types(lines: DataFrame) -> DataFrame:
    """Return one row per top-level field with its ``inferred_type`` and non-null value count.

    Numeric types widen from bigint to decimal to double. Fields with any other mix of types, or
    with only nulls, fall back to string.
    """
    by_type = _typed_values(lines).groupBy("field", "value_type")
    return _summarise_fields(by_type.agg(F.count("value").alias("count")))


def infer_record_schema(
    lines: DataFrame,
    text_fields: Sequence[str] = (),
    max_typed_columns: int = TYPED_COLUMNS,
) -> StructType:
    """Infer a schema that fits every value of the ``max_typed_columns`` most populated fields.

    Nested types are supported. ``text_fields`` come first and are always strings. Fields with
    conflicting types or too many nested keys also become strings. Spark's built-in inference is
    unsuitable for archiving: it drops empty objects and collects an unbounded set of field names
    in one place.
    """
    nested = F.when(
        F.col("value_type").isin("array", "struct"), unmark_json(F.col("value"))
    )
    field_schemas = materialise(
        _typed_values(lines, exact_numbers=True)
        .withColumn("nested", F.try_parse_json(nested))
        .groupBy(
            "field",
            "value_type",
            F.xxhash64(F.schema_of_variant("nested")).alias("shape_id"),
        )
        .agg(
            F.count("value").alias("count"),
            F.any_value("nested").alias("example"),
            F.length(F.schema_of_variant_agg("nested")).alias("shape_length"),
        ),
        "field-shapes",
    )
    name = F.col("field_name")
    top_fields = (
        _summarise_fields(field_schemas)
        .filter(~name.isin(*text_fields) & (F.length(name) <= _MAX_NAME_LENGTH))
        .orderBy(F.desc("value_count"), name)
        .take(max_typed_columns)
    )
    types = {
        field: _SCALAR_TYPES.get(inferred) for field, inferred, _ in sorted(top_fields)
    }
    types |= _infer_nested_types(
        field_schemas, [field for field, dtype in types.items() if dtype is None]
    )
    schema = text_schema(text_fields)
    for field, data_type in types.items():
        schema.add(field, data_type or StringType())
    return schema


def extract_all_fields(
    lines: DataFrame,
    text_fields: Sequence[str] = (),
    max_typed_columns: int = TYPED_COLUMNS,
) -> DataFrame:
    """Extract all fields of every record, using an extra pass to infer their types.

    Fields from ``infer_record_schema`` become columns, and the last column, ``other_fields``, maps
    the remaining field names to their text. A name that differs from an earlier one only in case
    gets a trailing underscore. A schema mismatch fails the job rather than skipping the record.
    """
    text, record = F.col("line_text"), F.col("record")
    schema = infer_record_schema(lines, text_fields, max_typed_columns)

    def build_error(reason: str) -> Column:
        return F.raise_error(F.format_string(f"a record in %s {reason}", "file_name"))

    def extract_typed(field: StructField) -> Column:
        value = F.try_element_at(record, F.lit(field.name))
        if field.dataType == StringType():
            return value
        if isinstance(field.dataType, ArrayType | StructType):
            return F.from_json(
                value, field.dataType, {**UNLIMITED_JSON_OPTIONS, "mode": "FAILFAST"}
            )
        cast_error = F.when(
            value.isNotNull(), build_error("does not fit the inferred schema")
        )
        return F.coalesce(value.try_cast(field.dataType), cast_error)

    depth_error = F.when(
        record_count(text).isNotNull(), build_error("is nested over 1,000 levels deep")
    )
    records = F.coalesce(parse_records(text, RECORD_MAP_TYPE), depth_error)
    other_fields = F.map_filter(record, lambda name, _: ~name.isin(schema.names))
    return (
        lines.select("file_name", F.explode(records).alias("record"))
        .withColumn("record", deduplicate_fields(record))
        .select(*map(extract_typed, schema), other_fields)
        .toDF(*_column_names([*schema.names, OTHER_FIELDS]))
    )


def detect_schema_drift(lines: DataFrame) -> DataFrame:
    """Return the fields that were added, removed or changed JSON type since the previous file.

    Files are ordered by name. Files with no records are skipped.
    """
    field_types = materialise(
        _explode_fields(lines)
        .select("file_name", "field", infer_json_type(F.col("value")).alias("kind"))
        .distinct(),
        "field-kinds",
    )
    comparison_sides = F.array(
        F.struct(
            F.when(F.col("previous_run").isNotNull(), F.col("file_name")).alias(
                "file_name"
            ),
            F.lit(True).alias("is_own"),
        ),
        F.struct(F.col("next_run").alias("file_name"), F.lit(False).alias("is_own")),
    )

    def collect_types(condition: Column) -> Column:
        type_names = F.sort_array(F.collect_set(F.when(condition, F.col("kind"))))
        return F.when(F.size(type_names) > 0, F.array_join(type_names, ","))

    previous_types = F.col("previous_kinds")
    current_types = F.col("kinds")
    drift = F.when(previous_types.isNull(), "added").when(
        current_types.isNull(), "removed"
    )
    return (
        field_types.join(build_run_calendar(field_types, "file_name"), "file_name")
        .select(
            F.inline(comparison_sides),
            unmark_string(F.col("field")).alias("field_name"),
            "kind",
        )
        .filter(F.col("file_name").isNotNull())
        .groupBy("file_name", "field_name")
        .agg(
            collect_types(~F.col("is_own")).alias("previous_kinds"),
            collect_types(F.col("is_own")).alias("kinds"),
        )
        .filter(~previous_types.eqNullSafe(current_types))
        .withColumn("drift", drift.otherwise("kinds_changed"))
        .withColumn("is_required", F.col("field_name").isin(*CURATED_FIELDS))
    )


def _explode_fields(lines: DataFrame, exact_numbers: bool = False) -> DataFrame:
    """Explode each record into one row per field; an empty record yields a null ``field``."""
    records = parse_records(F.col("marked"), RECORD_MAP_TYPE, exact_numbers)
    fields = F.explode_outer(deduplicate_fields(F.col("record")))
    return (
        lines.select("file_name", mark_strings(F.col("line_text")).alias("marked"))
        .select("file_name", F.explode(records).alias("record"))
        .select("file_name", fields.alias("field", "value"))
    )


def _typed_values(lines: DataFrame, exact_numbers: bool = False) -> DataFrame:
    values = _explode_fields(lines, exact_numbers).filter(F.col("field").isNotNull())
    return values.withColumn("value_type", _value_type(F.col("value")))


def _summarise_fields(counts: DataFrame) -> DataFrame:
    types = F.col("types")

    def has_only_types(*allowed_types: str) -> Column:
        return F.forall(types, lambda type_name: type_name.isin(*allowed_types))

    inferred_type = (
        F.when(F.size(types) == 0, "string")
        .when(F.size(types) == 1, types[0])
        .when(has_only_types("bigint", "decimal"), "decimal")
        .when(has_only_types("bigint", "decimal", "double"), "double")
        .otherwise("string")
    )
    return (
        counts.groupBy(unmark_string(F.col("field")).alias("field_name"))
        .agg(
            F.collect_set("value_type").alias("types"),
            F.sum("count").alias("value_count"),
        )
        .select("field_name", inferred_type.alias("inferred_type"), "value_count")
    )


def _value_type(value: Column) -> Column:
    json_type = infer_json_type(value)
    fits_bigint = value.try_cast("decimal(38, 0)").between(-(2**63), 2**63 - 1)
    integer_type = F.when(fits_bigint, "bigint").otherwise("decimal")
    number_type = F.when(value.rlike(r"\A-?\d{1,38}\z"), integer_type).otherwise(
        "double"
    )
    return (
        F.when(json_type == "number", number_type)
        .when(json_type == "object", "struct")
        .otherwise(json_type)
    )


def _infer_nested_types(
    field_schemas: DataFrame, names: list[str]
) -> dict[str, DataType | None]:
    """Infer the named fields' types, merging schemas only if their total size is within limits."""
    populated = field_schemas.withColumn("field", unmark_string(F.col("field"))).filter(
        F.col("field").isin(names) & (F.col("count") > 0)
    )
    can_merge = (F.sum("shape_length") <= _MAX_SHAPES_LENGTH) & (
        F.count("example") == F.count("*")
    )
    mergeable_fields = [
        field
        for field, fits in populated.groupBy("field").agg(can_merge).collect()
        if fits
    ]
    merged_schema = F.col("shape")
    merged = (
        populated.filter(F.col("field").isin(mergeable_fields))
        .groupBy("field")
        .agg(F.schema_of_variant_agg("example").alias("shape"))
        .filter(F.length(merged_schema) <= _MAX_MERGED_SHAPE_LENGTH)
        .filter(F.regexp_count(merged_schema, F.lit("<")) <= _MAX_NESTED_PARTS)
    )

    def parse_schema(variant_schema: str) -> DataType:
        ddl = _QUOTED_NAME_OR_OBJECT.sub(
            lambda match: match[1] or "STRUCT<", variant_schema
        )
        return DataType.fromDDL(ddl)

    return {
        field: _to_storable_type(parse_schema(schema))
        for field, schema in merged.collect()
    }


def _to_storable_type(data_type: DataType) -> DataType | None:
    """Replace null types and empty structs with strings; return None on type or name conflicts."""
    if isinstance(data_type, ArrayType):
        element_type = _to_storable_type(data_type.elementType)
        return element_type and ArrayType(element_type)
    if data_type in (NullType(), StructType()):
        return StringType()
    if isinstance(data_type, StructType):
        field_types = {
            field.name.lower(): _to_storable_type(field.dataType) for field in data_type
        }
        if len(field_types) < len(data_type) or None in field_types.values():
            return None
        return StructType(list(map(StructField, data_type.names, field_types.values())))
    return None if isinstance(data_type, VariantType) else data_type


def _column_names(field_names: Sequence[str]) -> list[str]:
    by_lower_case: dict[str, str] = {}
    for name in field_names:
        while not name or name.lower() in by_lower_case:
            name += "_"
        by_lower_case[name.lower()] = name
    return list(by_lower_case.values())
