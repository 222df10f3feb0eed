"""Gold-layer aggregates and the analyst reports built on them."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kegstack.operators import counts
from kegstack.operators.aliases import count_with_aliases
from kegstack.operators.cleaning import drop_null_cities
from kegstack.operators.snapshots import (
    get_latest_snapshot,
    get_latest_snapshot_times,
    split_at_latest_run,
)
from kegstack.plans import merges
from kegstack.queries import sql_parts as sql
from kegstack.queries.inputs import brewery_records
from kegstack.sources.gold import GOLD_VIEW, register_gold_view, read_gold, write_gold
from kegstack.sources.scratch import make_scratch_path, materialise
from kegstack.sources.tables import read_table


def gold_type_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the main gold table: record counts per type and city over all snapshots.

    Breweries are not deduplicated. Records with a null city are excluded.
    """
    return _build_gold_counts(spark, data_dir, "city")


GOLD_TYPE_CITY_SQL = (
    f"SELECT type, city, count(*) AS count FROM {sql.RECORDS_WITH_CITY} GROUP BY ALL"
)


def gold_type_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return record counts per type and state, excluding records with a null city."""
    return _build_gold_counts(spark, data_dir, "state")


GOLD_TYPE_STATE_SQL = (
    f"SELECT type, state, count(*) AS count FROM {sql.RECORDS_WITH_CITY} GROUP BY ALL"
)


def gold_view_type_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register gold as the SQL view ``gold_breweries`` and query it for totals by type.

    Returns one row per type with its ``total``, number of ``locations`` and ``largest_count``.
    """
    register_gold_view(
        counts.count_by_type(drop_null_cities(brewery_records(spark, data_dir)))
    )
    return spark.sql(f"""
        SELECT type, sum(count) AS total, count(*) AS locations, max(count) AS largest_count
        FROM {GOLD_VIEW} GROUP BY type
        """)


GOLD_VIEW_TYPE_TOTALS_SQL = f"""
SELECT type, sum(count)::BIGINT AS total, count(*) AS locations, max(count) AS largest_count
FROM ({GOLD_TYPE_CITY_SQL}) GROUP BY type
"""


def gold_latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records in the latest snapshot only, so reruns do not inflate the result.

    Returns one row per type and city, or no rows if the latest snapshot has no cities.
    """
    latest_snapshot = drop_null_cities(
        get_latest_snapshot(brewery_records(spark, data_dir))
    )
    return counts.count_by_type(latest_snapshot, per=["snapshot_at"])


GOLD_LATEST_SNAPSHOT_SQL = f"""
SELECT type, city, snapshot_at, count(*) AS count
FROM {sql.RECORDS_WITH_CITY} WHERE snapshot_at = {sql.LATEST_SNAPSHOT_AT} GROUP BY ALL
"""


def gold_current_breweries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct breweries by their current type and city, alongside all-time record counts.

    Returns one row per type and city seen in any snapshot. ``breweries`` is 0 for groups with no
    current breweries.
    """
    return counts.count_records_and_breweries(brewery_records(spark, data_dir))


GOLD_CURRENT_BREWERIES_SQL = f"""
SELECT type, city, count(*) AS record_count,
       count(DISTINCT brewery_id) FILTER (record_id IN (SELECT record_id FROM {sql.CURRENT_RECORDS}))
           AS breweries
FROM {sql.RECORDS_WITH_CITY} GROUP BY ALL
"""


def gold_standardised(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per type, state and city after standardising values and resolving aliases.

    This merges spelling variants that the raw counts treat as separate groups.
    """
    aliases = read_table(spark, data_dir, "value_aliases")
    return count_with_aliases(brewery_records(spark, data_dir), aliases)


GOLD_STANDARDISED_SQL = f"""
WITH aliases AS {sql.ALIASES}
SELECT coalesce(t.standard, {sql.standardised("r.type")}) AS type,
       coalesce(s.standard, {sql.standardised("r.state")}) AS state,
       {sql.standardised("r.city")} AS city,
       count(*) AS count, count(coalesce(t.standard, s.standard)) AS aliased_count
FROM brewery_records AS r
LEFT JOIN aliases AS t ON t.field_name = 'type' AND t.spelling = {sql.standardised("r.type")}
LEFT JOIN aliases AS s ON s.field_name = 'state' AND s.spelling = {sql.standardised("r.state")}
WHERE trim(r.city, ' ') <> '' GROUP BY ALL
"""


def gold_location_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up current brewery counts by state and city, per type and across all types.

    ``location_level`` and ``all_types`` distinguish subtotals from rows with a null state or type.
    """
    return counts.location_rollup(brewery_records(spark, data_dir))


GOLD_LOCATION_ROLLUP_SQL = f"""
SELECT CASE grouping(state, city) WHEN 0 THEN 'city' WHEN 1 THEN 'state' ELSE 'all' END
           AS location_level,
       grouping(type) = 1 AS all_types, state, city, type, count(*) AS breweries
FROM {sql.CURRENT_RECORDS} WHERE city IS NOT NULL
GROUP BY ROLLUP (state, city), ROLLUP (type) HAVING count(*) > 0
"""


def gold_type_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot current brewery counts by type into a wide reporting table with one row per city."""
    return counts.type_matrix(brewery_records(spark, data_dir))


GOLD_TYPE_MATRIX_SQL = f"""
SELECT state, city, count(*) FILTER (type = 'micro') AS micro,
       count(*) FILTER (type = 'brewpub') AS brewpub, count(*) FILTER (type = 'nano') AS nano,
       count(*) FILTER (type = 'regional') AS regional, count(*) FILTER (type = 'large') AS large,
       count(*) FILTER (type NOT IN ('micro', 'brewpub', 'nano', 'regional', 'large'))
           AS other_types,
       count(*) FILTER (type IS NULL) AS untyped, count(*) AS breweries,
       first(type ORDER BY alike DESC, type) FILTER (type IS NOT NULL) AS leading_type
FROM (SELECT *, count(*) OVER (PARTITION BY state, city, type) AS alike
      FROM {sql.CURRENT_STANDARDISED} WHERE city IS NOT NULL)
GROUP BY state, city
"""


def gold_top_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten cities per type by current brewery count, with the type's concentration.

    Types and cities are standardised. Ties are broken by city name.
    """
    return counts.top_cities(brewery_records(spark, data_dir))


GOLD_TOP_CITIES_SQL = f"""
SELECT type, row_number() OVER (PARTITION BY type ORDER BY breweries DESC, city)::INT AS city_rank,
       city, breweries, breweries / sum(breweries) OVER (PARTITION BY type) AS share_of_type,
       share_of_type / (sum(breweries) OVER (PARTITION BY city) / sum(breweries) OVER ())
           AS concentration
FROM (SELECT type, city, count(*) AS breweries FROM {sql.CURRENT_STANDARDISED}
      WHERE type IS NOT NULL AND city IS NOT NULL GROUP BY ALL)
QUALIFY city_rank <= 10
"""


def gold_snapshot_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trend in brewery counts per type and state across snapshots.

    Returns one row per snapshot, type and state, with the ``difference`` from the previous snapshot
    and a seven-snapshot ``moving_mean``.
    """
    return counts.snapshot_trend(brewery_records(spark, data_dir))


GOLD_SNAPSHOT_TREND_SQL = f"""
WITH counted AS (
    SELECT snapshot_at, type, state, count(DISTINCT brewery_id) AS breweries
    FROM {sql.RECORDS_WITH_CITY} WHERE brewery_id IS NOT NULL GROUP BY ALL),
zeros AS (
    SELECT unnest((SELECT list(snapshot_at) FROM {sql.RUN_CALENDAR})) AS snapshot_at, type, state, 0
    FROM (SELECT DISTINCT type, state FROM counted)),
filled AS (
    SELECT snapshot_at, type, state, max(breweries) AS breweries
    FROM (FROM counted UNION ALL FROM zeros) GROUP BY ALL)
SELECT *, breweries - lag(breweries) OVER series AS difference,
       avg(breweries) OVER (series ROWS 6 PRECEDING) AS moving_mean
FROM filled WINDOW series AS (PARTITION BY type, state ORDER BY snapshot_at)
"""


def gold_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally merge the latest batch into the per-snapshot counts.

    The batch is replayed to simulate a retry, which is a no-op. Returns the merged table, one row
    per snapshot, type and city; ``added`` is the latest batch's contribution to ``count``.
    """
    initial_batch, latest_batch = split_at_latest_run(brewery_records(spark, data_dir))
    table = merges.snapshot_gold_table(spark, make_scratch_path(spark, "gold"))
    for batch, batch_id in [
        (initial_batch, "load1"),
        (latest_batch, "load2"),
        (latest_batch, "load2"),
    ]:
        merges.merge_gold_counts(table, batch, batch_id)
    return table.read()


GOLD_INCREMENTAL_MERGE_SQL = f"""
SELECT snapshot_at, type, city, count(*) AS count,
       count(*) FILTER (loaded_at >= {sql.LATEST_SNAPSHOT_AT}) AS added
FROM {sql.RECORDS_WITH_CITY} GROUP BY ALL
"""


def gold_versioned_table(
    spark: SparkSession, data_dir: str, versions: int = 3
) -> DataFrame:
    """Publish a gold version as of each recent snapshot, then read each back by version number.

    Readers never see a partial write and can reproduce earlier reports. Returns one row per
    version, type and city.
    """
    records = brewery_records(spark, data_dir)
    table = merges.dated_gold_table(spark, make_scratch_path(spark, "gold"))
    snapshot_counts = materialise(
        counts.count_by_type(drop_null_cities(records), per=["snapshot_at"]), "counts"
    )
    published = [
        merges.publish_gold_as_of(table, snapshot_counts, as_of)
        for as_of in get_latest_snapshot_times(records, versions)
    ]

    def add_version_columns(df: DataFrame, version_no: int) -> DataFrame:
        is_current = F.lit(version_no == len(published)).alias("is_current")
        return df.select(
            F.lit(version_no).alias("version_no"),
            "type",
            "city",
            "as_of",
            "count",
            is_current,
        )

    if not published:
        return add_version_columns(spark.createDataFrame([], table.schema), 0)
    return reduce(
        DataFrame.union,
        [add_version_columns(table.read(v.number), v.number) for v in published],
    )


GOLD_VERSIONED_TABLE_SQL = f"""
WITH versions AS (
    SELECT row_number() OVER (ORDER BY snapshot_at)::INT AS version_no, snapshot_at AS as_of
    FROM (SELECT DISTINCT snapshot_at FROM brewery_records ORDER BY snapshot_at DESC LIMIT 3))
SELECT version_no, type, city, as_of, count(*) AS count, as_of = {sql.LATEST_SNAPSHOT_AT} AS is_current
FROM versions JOIN {sql.RECORDS_WITH_CITY} ON snapshot_at <= as_of GROUP BY version_no, type, city, as_of
"""


def _build_gold_counts(spark: SparkSession, data_dir: str, location: str) -> DataFrame:
    path = make_scratch_path(spark, "gold")
    write_gold(
        counts.count_by_type(
            drop_null_cities(brewery_records(spark, data_dir)), location
        ),
        path,
    )
    return read_gold(spark, path, location)
