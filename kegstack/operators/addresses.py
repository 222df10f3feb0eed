"""Parse free-form street addresses into components and standardise them."""

from collections.abc import Mapping
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kegstack.functions.text import blank_to_null

# Street suffix abbreviations and their full forms.
STREET_SUFFIXES = {
    "aly": "alley",
    "av": "avenue",
    "ave": "avenue",
    "blvd": "boulevard",
    "cir": "circle",
    "ct": "court",
    "dr": "drive",
    "hwy": "highway",
    "ln": "lane",
    "pkwy": "parkway",
    "pl": "place",
    "rd": "road",
    "sq": "square",
    "st": "street",
    "str": "street",
    "ter": "terrace",
}

# Unit designators and their standard forms.
UNIT_DESIGNATORS = {
    "#": "Unit",
    "apartment": "Apartment",
    "apt": "Apartment",
    "bldg": "Building",
    "building": "Building",
    "flat": "Flat",
    "floor": "Floor",
    "room": "Room",
    "ste": "Suite",
    "suite": "Suite",
    "unit": "Unit",
}

# These patterns expect a lower-case, single-spaced line with no commas or full stops.
_UNIT = rf"(?:\A| )({'|'.join(UNIT_DESIGNATORS)}) (?:# )?([a-z]?-?\d+-?[a-z]?|[a-z])(?= |\z)"
_PLACEMENT = r"\A(rear|back|front|side) (?:of )?(?=\d)"
_NUMBER = r"\d+[a-z]?(?:[-/]\d+[a-z]?)?"
_NUMBER_FIRST = rf"\A(?:no )?({_NUMBER})(?: |\z)"
_NUMBER_LAST = rf"(?<!\bbox|\broute|\bhighway|\bhwy) (?:no )?({_NUMBER})\z"
_STREET = r"\A(.+? )([^ ]+)((?: (?:[ns][ew]?|[ew]))?)\z"
_EXTENDED_POSTAL_CODE = r"\A(\d{5})(\d{4})\z"


def standardise_addresses(df: DataFrame) -> DataFrame:
    """Add the parsed components and standard forms of ``street`` and ``postal_code``.

    "Mill St. 36, ste b" gives ``house_number`` 36, ``street_name`` "Mill Street", ``unit``
    "Suite B" and ``standard_street`` "36 Mill Street, Suite B". "Rear of" is treated as a unit.
    Postal codes have separators removed and leading zeros preserved; the last four digits of a
    nine-digit code become the ``postal_extension``. Missing components are null.
    """
    line = F.col("_line")
    starts_with_number = F.col("_line").rlike(_NUMBER_FIRST)
    padded_street = F.replace(F.lower("street"), F.lit("#"), F.lit(" # "))
    unit = _concat_or_null(
        " ",
        _lookup(UNIT_DESIGNATORS, _extract_group(line, _UNIT)),
        F.upper(_extract_group(line, _UNIT, 2)),
    )
    number_pattern = F.when(starts_with_number, _NUMBER_FIRST).otherwise(_NUMBER_LAST)
    house_number = F.coalesce(
        _extract_group(line, _NUMBER_FIRST), _extract_group(line, _NUMBER_LAST)
    )
    postal_code = blank_to_null(
        F.upper(F.regexp_replace("postal_code", r"[^\p{L}\p{N}]+", ""))
    )
    base_postal_code = F.regexp_replace(postal_code, _EXTENDED_POSTAL_CODE, "$1")
    placement = F.concat("_placement", F.lit(" of"))
    return (
        df.withColumn(
            "_line", F.trim(F.regexp_replace(padded_street, r"[\s\p{Z},.]+", " "))
        )
        .withColumns({"_unit": unit, "_line": _remove_first_match(line, _UNIT)})
        .withColumn("_placement", F.initcap(_extract_group(line, _PLACEMENT)))
        .withColumn("_line", F.regexp_replace(line, _PLACEMENT, ""))
        .withColumn("house_number", F.upper(house_number))
        .withColumn("_line", F.regexp_replace(line, number_pattern, ""))
        .withColumn("street_name", _standardise_street_name(line))
        .select(
            *df.columns,
            "house_number",
            "street_name",
            _concat_or_null(", ", "_placement", "_unit").alias("unit"),
            _concat_or_null(
                ", ",
                _concat_or_null(" ", placement, "house_number", "street_name"),
                "_unit",
            ).alias("standard_street"),
            F.when(postal_code.rlike(r"\d"), base_postal_code).alias(
                "standard_postal_code"
            ),
            _extract_group(postal_code, _EXTENDED_POSTAL_CODE, 2).alias(
                "postal_extension"
            ),
        )
    )


def _standardise_street_name(line: Column) -> Column:
    """Title-case the street name and expand its suffix.

    Only the last word, or the word before a trailing compass direction, is expanded, because a
    leading "St" means "Saint".
    """
    suffix = _extract_group(line, _STREET, 2)
    name = F.concat(
        _extract_group(line, _STREET),
        F.coalesce(_lookup(STREET_SUFFIXES, suffix), suffix),
    )
    full_name = F.concat(F.initcap(name), F.upper(F.regexp_extract(line, _STREET, 3)))
    return blank_to_null(F.coalesce(full_name, F.initcap(line)))


def _extract_group(text: Column, pattern: str, group_index: int = 1) -> Column:
    return F.nullif(F.regexp_extract(text, pattern, group_index), F.lit(""))


def _remove_first_match(text: Column, pattern: str) -> Column:
    return F.trim(F.regexp_replace(text, pattern + r"(?<after>.*)", "${after}"))


def _lookup(mapping: Mapping[str, str], key: Column) -> Column:
    return F.try_element_at(F.create_map(*map(F.lit, chain(*mapping.items()))), key)


def _concat_or_null(separator: str, *parts: Column | str) -> Column:
    return F.nullif(F.concat_ws(separator, *parts), F.lit(""))
