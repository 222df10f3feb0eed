"""Field names and accepted values for brewery directory records."""

from collections.abc import Iterable

from pyspark.sql.types import StringType, StructField, StructType

# Fields retained in silver.
CURATED_FIELDS = ("name", "type", "city", "state")

# Curated fields that can be used as silver partition columns and gold grouping keys.
LOCATION_FIELDS = ("city", "state")

# All string fields returned by the API.
TEXT_FIELDS = (
    *CURATED_FIELDS,
    "street",
    "postal_code",
    "country",
    "latitude",
    "longitude",
    "phone",
    "website_url",
    "founded_year",
    "updated_at",
)

# The accepted brewery types, in standardised spelling.
BREWERY_TYPES = (
    "micro",
    "brewpub",
    "planning",
    "regional",
    "contract",
    "nano",
    "large",
    "taproom",
    "closed",
)


def text_schema(names: Iterable[str]) -> StructType:
    """Build a schema with one string column per name."""
    return StructType([StructField(name, StringType()) for name in names])
