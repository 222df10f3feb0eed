"""Text normalisation helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def blank_to_null(text: Column | str) -> Column:
    """Trim the text, returning null if the result is empty."""
    return F.nullif(F.trim(text), F.lit(""))


def standardised(text: Column | str) -> Column:
    """Trim and lowercase the text; blank text becomes null."""
    return F.lower(blank_to_null(text))


def standardised_columns(*names: str) -> dict[str, Column]:
    """Build a ``withColumns`` mapping that standardises the named columns in place."""
    return {name: standardised(name) for name in names}


def without_accents(text: Column | str) -> Column:
    """Apply canonical decomposition (NFD) and strip combining diacritical marks.

    Spark SQL has no normalisation function, so this calls the ICU library that ships with it.
    """
    decomposed = F.reflect(
        F.lit("com.ibm.icu.text.Normalizer"),
        F.lit("decompose"),
        F.coalesce(text, F.lit("")),
        F.lit(False),
    )
    return F.when(
        F.isnotnull(text), F.regexp_replace(decomposed, r"[\u0300-\u036F]", "")
    )


def normalised_text_key(text: Column | str) -> Column:
    """Build a match key that ignores accents, case and extra spaces."""
    return F.trim(F.regexp_replace(F.lower(without_accents(text)), " +", " "))


def distinct_tokens(text: Column | str) -> Column:
    """Extract the distinct lowercase alphanumeric tokens; null text yields an empty array."""
    lowercased = F.lower(F.coalesce(text, F.lit("")))
    return F.array_distinct(
        F.regexp_extract_all(lowercased, F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    )


def concat_matching_names(conditions: dict[str, Column]) -> Column:
    """Return the comma-separated names of the conditions that are true, in order."""
    return F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in conditions.items())
    )
