"""Location cleaning and enrichment: cities, states, coordinates, addresses and districts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kegstack.operators import cities
from kegstack.operators.addresses import standardise_addresses
from kegstack.operators.aliases import check_state_aliases
from kegstack.operators.coordinates import repair_coordinates
from kegstack.operators.districts import find_districts
from kegstack.queries import sql_parts as sql
from kegstack.queries.inputs import brewery_records
from kegstack.sources.tables import read_table


def city_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find city names that differ only in case, whitespace or accents.

    Returns one row per spelling variant. Variants of the same city share a ``city_key``, and the
    most frequent one is the ``preferred_city``.
    """
    return cities.find_spelling_variants(brewery_records(spark, data_dir))


def city_spelling_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match each city name to a known city, with a maximum edit distance of two.

    Uncorrected typos create separate partitions and gold groups. Returns one row per standardised
    state and city, with nulls where no known city matches.
    """
    known_cities_df = read_table(spark, data_dir, "known_cities")
    return cities.match_known_cities(brewery_records(spark, data_dir), known_cities_df)


CITY_SPELLING_REPAIR_SQL = f"""
WITH places AS (
    SELECT {sql.standardised("state")} AS state, {sql.standardised("city")} AS city,
           count(*) AS row_count
    FROM brewery_records WHERE trim(city, ' ') <> '' GROUP BY ALL),
known AS (
    SELECT city_id, city AS known_city, {sql.standardised("city")} AS known_name,
           {sql.standardised("state")} AS known_state
    FROM known_cities),
candidates AS (
    SELECT *, ({sql.edit_distance("city", "known_name")})::INT AS edit_distance
    FROM (SELECT *, coalesce(state IN (SELECT known_state FROM known), false) AS is_listed
          FROM places)
    JOIN known ON (state = known_state OR NOT is_listed)
        AND abs(length(city) - length(known_name)) <= 2),
best AS (
    SELECT * FROM candidates
    WHERE edit_distance = 0 OR edit_distance <= 2 AND length(city) >= 5 AND length(known_name) >= 5
    QUALIFY row_number() OVER (PARTITION BY state, city ORDER BY edit_distance, city_id) = 1)
SELECT places.*, city_id, known_city, edit_distance
FROM places LEFT JOIN best
ON places.city = best.city AND places.state IS NOT DISTINCT FROM best.state
"""


def missing_city_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing cities for current breweries from their earlier records or coordinates.

    Breweries without a city are otherwise excluded from the counts. Returns one row per affected
    brewery, with the imputation source in ``basis``.
    """
    known_cities_df = read_table(spark, data_dir, "known_cities")
    return cities.recover_missing_cities(
        brewery_records(spark, data_dir), known_cities_df
    )


MISSING_CITY_RECOVERY_SQL = f"""
WITH cityless AS (
    SELECT brewery_id, (
        SELECT last(city ORDER BY snapshot_at, record_id) FROM brewery_records AS past
        WHERE past.brewery_id = now.brewery_id AND trim(past.city, ' ') <> '') AS earlier
    FROM {sql.CURRENT_RECORDS} AS now WHERE coalesce(trim(city, ' '), '') = ''),
nearest AS (
    SELECT brewery_id, city, {sql.great_circle_km("here", "centre")} AS distance_km
    FROM cityless JOIN {sql.CURRENT_WITH_COORDINATES} AS here USING (brewery_id)
    JOIN known_cities AS centre ON abs(centre.latitude - here.latitude) < 1
    WHERE earlier IS NULL AND abs(centre.latitude) <= 90 AND abs(centre.longitude) <= 180
      AND distance_km <= 50
    QUALIFY row_number() OVER (PARTITION BY brewery_id ORDER BY distance_km, city_id) = 1)
SELECT brewery_id, coalesce(earlier, city) AS recovered_city,
       CASE WHEN earlier IS NOT NULL THEN 'history' WHEN city IS NOT NULL THEN 'coordinates'
            ELSE 'none' END AS basis,
       distance_km
FROM cityless LEFT JOIN nearest USING (brewery_id)
"""


def gold_repaired_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count current breweries by type and city after imputing missing cities and fixing typos."""
    known_cities_df = read_table(spark, data_dir, "known_cities")
    return cities.count_with_repaired_cities(
        brewery_records(spark, data_dir), known_cities_df
    )


GOLD_REPAIRED_CITIES_SQL = f"""
WITH filled AS (
    SELECT type, state, coalesce(city, {sql.standardised("recovered_city")}) AS city, recovered_city
    FROM {sql.CURRENT_STANDARDISED} LEFT JOIN ({MISSING_CITY_RECOVERY_SQL}) USING (brewery_id)),
matches AS (WITH brewery_records AS (FROM filled) FROM ({CITY_SPELLING_REPAIR_SQL}))
SELECT type, coalesce({sql.standardised("known_city")}, filled.city) AS city, count(*) AS breweries,
       count(recovered_city) AS recovered, count(*) FILTER (edit_distance > 0) AS respelt
FROM filled JOIN matches
ON filled.city = matches.city AND filled.state IS NOT DISTINCT FROM matches.state
GROUP BY ALL
"""


def state_alias_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each unrecognised state from its cities and compare the result with the alias table.

    Helps maintainers find missing or incorrect aliases. Returns one row per standardised state
    value that does not match the state of any known city.
    """
    known_cities_df = read_table(spark, data_dir, "known_cities")
    aliases_df = read_table(spark, data_dir, "value_aliases")
    return check_state_aliases(
        brewery_records(spark, data_dir), known_cities_df, aliases_df
    )


STATE_ALIAS_CHECK_SQL = f"""
WITH known AS (
    SELECT {sql.standardised("state")} AS home, {sql.standardised("city")} AS place
    FROM known_cities WHERE home IS NOT NULL AND place IS NOT NULL),
homes AS (
    SELECT place, min(home) AS home FROM known GROUP BY place HAVING count(DISTINCT home) = 1),
votes AS (
    SELECT {sql.standardised("state")} AS spelling, home, count(*) AS size, count(home) AS support
    FROM brewery_records LEFT JOIN homes ON place = {sql.standardised("city")} GROUP BY ALL),
tally AS (
    SELECT spelling, sum(size)::BIGINT AS row_count,
           first(home ORDER BY support DESC, home) AS suggested_state,
           max(support) AS supporting_rows
    FROM votes WHERE spelling IS NOT NULL AND spelling NOT IN (SELECT home FROM known)
    GROUP BY spelling)
SELECT spelling AS state, row_count, suggested_state, supporting_rows, standard AS listed_state,
       CASE WHEN suggested_state IS NULL THEN 'no_evidence' WHEN standard IS NULL THEN 'unlisted'
            WHEN standard = suggested_state THEN 'confirmed' ELSE 'contradicted' END AS verdict
FROM tally LEFT JOIN (FROM {sql.ALIASES} WHERE field_name = 'state') USING (spelling)
"""


def coordinate_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fix decimal commas and swapped axes in current coordinates and check them against the city.

    Returns one row per brewery. A ``finding`` of 'far_from_city' means that either the city or the
    coordinates are wrong.
    """
    known_cities_df = read_table(spark, data_dir, "known_cities")
    return repair_coordinates(brewery_records(spark, data_dir), known_cities_df)


COORDINATE_REPAIR_SQL = f"""
WITH sent AS (
    SELECT brewery_id, {sql.standardised("city")} AS place, concat(latitude, longitude) AS text,
           {sql.plain_decimal("replace(latitude, ',', '.')")} AS north,
           {sql.plain_decimal("replace(longitude, ',', '.')")} AS east
    FROM {sql.CURRENT_RECORDS}),
readings AS (
    FROM (SELECT brewery_id, place, north AS latitude, east AS longitude, false AS swapped FROM sent
          UNION ALL SELECT brewery_id, place, east, north, true FROM sent)
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180 AND (latitude <> 0 OR longitude <> 0)),
measured AS (
    SELECT *, (
        SELECT min({sql.great_circle_km("here", "centre")}) FROM known_cities AS centre
        WHERE {sql.standardised("centre.city")} = place
          AND abs(centre.latitude) <= 90 AND abs(centre.longitude) <= 180) AS distance_km
    FROM readings AS here),
best AS (
    FROM measured QUALIFY row_number() OVER (
        PARTITION BY brewery_id ORDER BY distance_km <= 100 DESC NULLS LAST, swapped) = 1
        AND (distance_km <= 100 OR NOT swapped))
SELECT brewery_id, latitude, longitude, distance_km,
       nullif(concat_ws(',', if(latitude IS NOT NULL AND text LIKE '%,%', 'decimal_comma', NULL),
                        if(swapped, 'swapped', NULL)), '') AS repairs,
       CASE WHEN distance_km <= 100 THEN 'near_city' WHEN distance_km > 100 THEN 'far_from_city'
            WHEN latitude IS NOT NULL THEN 'unverified' WHEN trim(text, ' ') = '' THEN 'missing'
            ELSE 'unusable' END AS finding
FROM sent LEFT JOIN best USING (brewery_id)
"""


def address_standardisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and standardise every current and historical brewery address.

    This makes different formats of the same address compare equal. Returns one row per brewery,
    raw street line and raw postal code, with the number of source records in ``row_count``.
    """
    address_groups = brewery_records(spark, data_dir).groupBy(
        "brewery_id", "street", "postal_code"
    )
    return standardise_addresses(address_groups.agg(F.count("*").alias("row_count")))


ADDRESSES_SQL = """
SELECT brewery_id, street, postal_code, count(*) AS row_count FROM brewery_records GROUP BY ALL
"""


def brewery_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster breweries into districts by spatial density, ignoring city boundaries and names.

    Returns one row per current brewery with valid coordinates: the number of ``neighbours`` within
    500 metres, its ``standing`` (core, border or outside) and its ``district_id``, if any.
    """
    return find_districts(brewery_records(spark, data_dir))


BREWERY_DISTRICTS_SQL = f"""
WITH RECURSIVE points AS {sql.CURRENT_WITH_COORDINATES},
near AS (
    SELECT a.brewery_id, b.brewery_id AS other
    FROM points AS a JOIN points AS b ON b.latitude BETWEEN a.latitude - 0.01 AND a.latitude + 0.01
    WHERE {sql.great_circle_km("a", "b")} <= 0.5),
degrees AS (SELECT brewery_id, count(*) - 1 AS neighbours FROM near GROUP BY ALL),
cores AS (SELECT brewery_id FROM degrees WHERE neighbours >= 3),
reached(other, origin) AS (
    SELECT brewery_id, brewery_id FROM cores
    UNION
    SELECT brewery_id, origin FROM reached JOIN near USING (other) JOIN cores USING (brewery_id)
    WHERE origin < brewery_id)
SELECT brewery_id, neighbours,
       CASE WHEN neighbours >= 3 THEN 'core' WHEN count(origin) > 0 THEN 'border'
            ELSE 'outside' END AS standing,
       min(origin) AS district_id
FROM degrees JOIN near USING (brewery_id)
LEFT JOIN (SELECT other, min(origin) AS origin FROM reached GROUP BY ALL) USING (other)
GROUP BY brewery_id, neighbours
"""
