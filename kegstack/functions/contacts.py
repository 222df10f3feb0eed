"""Normalised match keys for phone numbers and websites."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_PHONE_DIGITS = 7


def phone_key(phone: Column | str) -> Column:
    """Extract a phone number's digits; null if too short or a placeholder of one repeated digit."""
    digits = F.regexp_replace(phone, r"[^0-9]+", "")
    valid_pattern = rf"\A(?!(\d)\1*+\z)\d{{{MIN_PHONE_DIGITS},}}"
    return F.regexp_substr(digits, F.lit(valid_pattern))


def site_key(url: Column | str) -> Column:
    """Extract a URL's lowercase host without ``www.``; null unless it contains a dot."""
    host_pattern = r"\A(?:https?://)?+(?:www\.)?+([^/?#.]*\.[^/?#]*)"
    return F.nullif(F.regexp_extract(F.trim(F.lower(url)), host_pattern, 1), F.lit(""))
