"""Row-level cleaning for the silver layer. None of these transformations triggers a shuffle."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kegstack.fields import BREWERY_TYPES, CURATED_FIELDS
from kegstack.functions.parsing import (
    CONVERTERS,
    plain_decimal,
    plain_integer,
    utc_time,
)
from kegstack.functions.text import (
    blank_to_null,
    concat_matching_names,
    standardised,
    standardised_columns,
)
from kegstack.settings import CurationSettings

CONVERSIONS: Mapping[str, Callable[[str], Column]] = {
    "latitude": plain_decimal,
    "longitude": plain_decimal,
    "founded_year": plain_integer,
    "updated_at": utc_time,
}


def drop_null_cities(records: DataFrame) -> DataFrame:
    """Drop records whose city is null. Records with an empty or blank city are kept."""
    return records.filter(F.col("city").isNotNull())


def curate(
    records: DataFrame, keep: Sequence[str] = (), standardise: bool = False
) -> DataFrame:
    """Select the curated silver fields, plus any in ``keep``, and drop records with a null city.

    Standardisation runs before the filter, so enabling it also drops blank cities.
    """
    df = records.select(*CURATED_FIELDS, *keep)
    if standardise:
        df = df.withColumns(standardised_columns(*CURATED_FIELDS))
    return drop_null_cities(df)


def build_silver_records(
    records: DataFrame, settings: CurationSettings, keep: Sequence[str] = ()
) -> DataFrame:
    """Curate the records according to ``settings`` and convert any typed fields."""
    conversions = {
        name: CONVERTERS[data_type] for name, data_type in settings.typed_fields.items()
    }
    df = curate(records, [*conversions, *keep], settings.standardise)
    return convert_types(df, conversions) if conversions else df


def convert_types(
    records: DataFrame, conversions: Mapping[str, Callable[[str], Column]] = CONVERSIONS
) -> DataFrame:
    """Convert string columns in place. ``failed_fields`` counts the values that became null."""
    non_null_count = sum(F.isnotnull(name).cast("int") for name in conversions)
    return (
        records.withColumn("failed_fields", non_null_count)
        .withColumns({name: convert(name) for name, convert in conversions.items()})
        .withColumn("failed_fields", F.col("failed_fields") - non_null_count)
    )


def with_rule_violations(records: DataFrame) -> DataFrame:
    """Add ``reasons``: a comma-separated list of failed rules, or null if the record is valid."""
    rules = {
        "missing_id": F.col("brewery_id").isNull(),
        **{f"missing_{name}": blank_to_null(name).isNull() for name in CURATED_FIELDS},
        "unknown_type": ~standardised("type").isin(*BREWERY_TYPES),
    }
    return records.withColumn(
        "reasons", F.nullif(concat_matching_names(rules), F.lit(""))
    )
