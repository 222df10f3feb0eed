"""Data quality checks at the layer, record and snapshot level."""

from pyspark.sql import DataFrame, SparkSession

from kegstack.fields import BREWERY_TYPES, CURATED_FIELDS, TEXT_FIELDS
from kegstack.operators import monitoring
from kegstack.operators.cleaning import curate
from kegstack.operators.counts import count_by_type
from kegstack.operators.quality import reconcile
from kegstack.plans.alerting import alert_on_failed_checks, alert_on_unhealthy_snapshots
from kegstack.plans.quarantine import validate_records
from kegstack.plans.transform import build_layers
from kegstack.queries import sql_parts as sql
from kegstack.queries.inputs import brewery_records, create_scratch_layers
from kegstack.settings import RunSettings
from kegstack.sources.gold import read_gold, write_gold
from kegstack.sources.scratch import make_scratch_path
from kegstack.sources.silver import read_silver
from kegstack.sources.tables import store_table


def layer_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver and gold, then check that no layer is empty and that their counts reconcile.

    Always returns five rows, one per check. Failed checks are logged by name and raise alerts.
    """
    records_df = brewery_records(spark, data_dir)
    layers = create_scratch_layers(spark)
    # Skip partitioning: the checks don't need it, and long cities can exceed directory name limits.
    store_table(curate(records_df), layers.silver)
    write_gold(count_by_type(curate(records_df)), layers.gold)
    return alert_on_failed_checks(records_df, RunSettings(layers))


LAYER_QUALITY_REPORT_SQL = f"""
WITH sizes AS (
    SELECT count(*) AS bronze, count(city) AS silver,
           (SELECT count(*) FROM (SELECT DISTINCT type, city FROM {sql.RECORDS_WITH_CITY})) AS gold
    FROM brewery_records)
SELECT 'bronze_not_empty' AS check_name, bronze AS observed, 1 AS expected, bronze >= 1 AS passed
FROM sizes
UNION ALL SELECT 'silver_not_empty', silver, 1, silver >= 1 FROM sizes
UNION ALL SELECT 'gold_not_empty', gold, 1, gold >= 1 FROM sizes
UNION ALL SELECT 'silver_matches_bronze', silver, silver, true FROM sizes
UNION ALL SELECT 'gold_sums_to_silver', silver, silver, true FROM sizes
"""


def silver_gold_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver and gold, then reconcile the stored tables by group.

    Returns one row per type and city in either layer. A mismatch is expected for empty-string
    cities, because silver reads them back as null.
    """
    layers = create_scratch_layers(spark)
    build_layers(brewery_records(spark, data_dir), RunSettings(layers))
    return reconcile(read_silver(spark, layers.silver), read_gold(spark, layers.gold))


SILVER_GOLD_RECONCILIATION_SQL = f"""
SELECT type, city, count(*) FILTER (in_silver) AS silver_rows,
       count(*) FILTER (NOT in_silver) AS gold_count, silver_rows = gold_count AS agrees
FROM (SELECT type, nullif(city, '') AS city, true AS in_silver FROM {sql.RECORDS_WITH_CITY}
      UNION ALL SELECT type, city, false FROM {sql.RECORDS_WITH_CITY})
GROUP BY type, city
"""


def record_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the records and return the quarantined ones with their rejection reasons.

    A valid record has an id, all four curated fields and an allowed type. Returns one row per
    invalid record, including duplicates.
    """
    _, rejected_df = validate_records(
        brewery_records(spark, data_dir), make_scratch_path(spark, "judged")
    )
    return rejected_df.select("record_id", "snapshot_at", *CURATED_FIELDS, "reasons")


RECORD_VALIDATION_SQL = f"""
SELECT record_id, snapshot_at, name, type, city, state, concat_ws(',',
    CASE WHEN brewery_id IS NULL THEN 'missing_id' END,
    CASE WHEN {sql.standardised("name")} IS NULL THEN 'missing_name' END,
    CASE WHEN {sql.standardised("type")} IS NULL THEN 'missing_type' END,
    CASE WHEN {sql.standardised("city")} IS NULL THEN 'missing_city' END,
    CASE WHEN {sql.standardised("state")} IS NULL THEN 'missing_state' END,
    CASE WHEN {sql.standardised("type")} NOT IN {BREWERY_TYPES} THEN 'unknown_type' END) AS reasons
FROM brewery_records WHERE reasons <> ''
"""


def field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values, cardinality and length for each text field in each snapshot.

    Returns one row per snapshot and field. A ``top_value`` with a high count is often a
    placeholder.
    """
    return monitoring.profile_fields(brewery_records(spark, data_dir))


FIELD_PROFILE_SQL = f"""
WITH cells AS (
    SELECT snapshot_at, field_name, value,
           count(value) OVER (PARTITION BY snapshot_at, field_name, value) AS frequency
    FROM brewery_records UNPIVOT INCLUDE NULLS (value FOR field_name IN ({", ".join(TEXT_FIELDS)})))
SELECT snapshot_at, field_name, count(*) AS row_count, count(*) - count(value) AS null_count,
       count(*) FILTER (trim(value, ' ') = '') AS blank_count,
       count(DISTINCT value) AS distinct_count, max(length(value))::INT AS max_length,
       first(value ORDER BY frequency DESC, value) AS top_value, max(frequency) AS top_count
FROM cells GROUP BY ALL
"""


def snapshot_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag and alert on snapshots with low volume, missing cities, late loads or a preceding gap.

    Returns one row per snapshot, including healthy ones, with the flags and underlying metrics.
    """
    records_df = brewery_records(spark, data_dir)
    return alert_on_unhealthy_snapshots(records_df, create_scratch_layers(spark).alerts)


SNAPSHOT_HEALTH_SQL = """
SELECT *, median(row_count) OVER (runs ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS usual_rows,
       coalesce(row_count < usual_rows / 2, false) AS low_volume,
       city_rows < row_count / 2 AS few_cities, late_rows > row_count / 2 AS loaded_late,
       coalesce(snapshot_at > lag(snapshot_at) OVER runs + INTERVAL 36 HOUR, false) AS after_gap
FROM (SELECT snapshot_at, count(*) AS row_count, count(city) AS city_rows,
             count(*) FILTER (loaded_at > snapshot_at + INTERVAL 24 HOUR) AS late_rows
      FROM brewery_records GROUP BY snapshot_at)
WINDOW runs AS (ORDER BY snapshot_at)
"""


def gold_cutoff_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and gold groups affected by late-arriving data at cutoffs of 1 to 72 hours.

    Shows the trade-off between freshness and completeness. Returns one row per snapshot and
    ``wait_hours``.
    """
    return monitoring.compute_cutoff_impact(brewery_records(spark, data_dir))


GOLD_CUTOFF_EFFECTS_SQL = f"""
WITH judged AS (
    SELECT snapshot_at, wait_hours, [type, city] AS place,
           loaded_at > snapshot_at + to_hours(wait_hours) AS is_late
    FROM (SELECT *, unnest([1, 6, 24, 72]) AS wait_hours FROM {sql.RECORDS_WITH_CITY}))
SELECT snapshot_at, wait_hours, count(*) AS row_count, count(*) FILTER (is_late) AS missing_rows,
       count(DISTINCT place) AS groups, count(DISTINCT place) FILTER (is_late) AS wrong_groups,
       count(DISTINCT place) - count(DISTINCT place) FILTER (NOT is_late) AS absent_groups
FROM judged GROUP BY snapshot_at, wait_hours
"""


def type_mix_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in the brewery type distribution between consecutive snapshots.

    A sudden shift suggests a data issue. Returns one row per snapshot except the first.
    ``distance`` ranges from 0 to 1, and ``drifted`` is true when it exceeds 0.1.
    """
    return monitoring.compute_type_drift(brewery_records(spark, data_dir))


TYPE_MIX_DRIFT_SQL = f"""
WITH shares AS (
    SELECT snapshot_at AS counted_at, {sql.standardised("type")} AS kind,
           count(*) / sum(count(*)) OVER (PARTITION BY snapshot_at) AS share
    FROM brewery_records GROUP BY snapshot_at, kind),
shifts AS (
    SELECT snapshot_at, previous_at, abs(sum(if(counted_at = snapshot_at, share, -share))) AS shift
    FROM {sql.RUN_CALENDAR} JOIN shares ON counted_at IN (snapshot_at, previous_at)
    WHERE previous_at IS NOT NULL GROUP BY snapshot_at, previous_at, kind)
SELECT snapshot_at, previous_at, sum(shift) / 2 AS distance, max(shift) AS largest_shift,
       round(distance, 12) > 0.1 AS drifted
FROM shifts GROUP BY snapshot_at, previous_at
"""


def repeated_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate brewery ids in each snapshot and classify them as harmless or conflicting.

    Returns one row per affected snapshot and brewery, with counts of rows, distinct records and
    distinct value combinations.
    """
    return monitoring.repeated_ids(brewery_records(spark, data_dir))


REPEATED_ID_CONFLICTS_SQL = """
SELECT snapshot_at, brewery_id, count(*) AS row_count, count(DISTINCT record_id) AS records,
       count(DISTINCT [name, type, city, state]) AS variants,
       CASE WHEN variants > 1 THEN 'conflict' WHEN records > 1 THEN 'listed_again'
            ELSE 'redelivered' END AS repeat_kind
FROM brewery_records WHERE brewery_id IS NOT NULL
GROUP BY snapshot_at, brewery_id HAVING row_count > 1
"""
