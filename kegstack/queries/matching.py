"""Duplicate detection and entity resolution for brewery listings."""

from pyspark.sql import DataFrame, SparkSession

from kegstack.operators import duplicates
from kegstack.queries import sql_parts as sql
from kegstack.queries.inputs import brewery_records


def duplicate_listing_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candidate duplicates by fuzzy matching listing names within each city.

    Returns one row per pair of current listings whose standardised names have an edit distance of
    at most two, with the lower ID in ``left_id``.
    """
    return duplicates.find_similar_name_pairs(brewery_records(spark, data_dir))


DUPLICATE_LISTING_PAIRS_SQL = f"""
WITH listings AS {sql.CURRENT_STANDARDISED}
SELECT a.brewery_id AS left_id, b.brewery_id AS right_id, a.city,
       ({sql.edit_distance("a.name", "b.name")})::INT AS edit_distance
FROM listings AS a JOIN listings AS b
ON a.city = b.city AND a.brewery_id < b.brewery_id AND abs(length(a.name) - length(b.name)) <= 2
WHERE edit_distance <= 2
"""


def linked_listing_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group listings into businesses using connected components over shared phones or websites.

    Returns one row per brewery, with ``group_id`` (the lowest ID in its group) and ``group_size``.
    """
    return duplicates.group_by_shared_contacts(brewery_records(spark, data_dir))


LINKED_LISTING_GROUPS_SQL = f"""
WITH RECURSIVE contacts AS {sql.CONTACTS},
reached(brewery_id, origin) AS (
    SELECT brewery_id, brewery_id FROM {sql.CURRENT_RECORDS}
    UNION
    SELECT there.brewery_id, origin FROM reached JOIN contacts AS here USING (brewery_id)
    JOIN contacts AS there USING (contact) WHERE origin < there.brewery_id)
SELECT brewery_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached GROUP BY brewery_id
"""


def gold_without_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count current listings per type and city, before and after deduplication."""
    return duplicates.count_deduplicated(brewery_records(spark, data_dir))


GOLD_WITHOUT_DUPLICATES_SQL = f"""
WITH RECURSIVE listings AS (FROM {sql.CURRENT_STANDARDISED} WHERE city IS NOT NULL),
contacts AS (FROM listings JOIN {sql.CONTACTS} USING (brewery_id)),
links AS (
    SELECT a.brewery_id, b.brewery_id AS other
    FROM contacts AS a JOIN contacts AS b USING (city, contact)
    WHERE a.brewery_id <> b.brewery_id AND {sql.edit_distance("a.name", "b.name")} <= 2),
reached(brewery_id, origin) AS (
    SELECT brewery_id, brewery_id FROM listings
    UNION SELECT other, origin FROM reached JOIN links USING (brewery_id) WHERE origin < other)
SELECT type, city, count(*) AS listings,
       count(*) FILTER (
           brewery_id NOT IN (SELECT brewery_id FROM reached WHERE origin < brewery_id))
           AS breweries
FROM listings GROUP BY type, city
"""
