"""Brewery history queries: current records, validity periods, changes and listing gaps."""

from pyspark.sql import DataFrame, SparkSession

from kegstack.operators import history
from kegstack.operators.snapshots import split_at_latest_run
from kegstack.plans.merges import directory_table, upsert_directory
from kegstack.queries import sql_parts as sql
from kegstack.queries.inputs import brewery_records
from kegstack.sources.scratch import make_scratch_path
from kegstack.sources.tables import store_table


def directory_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest batch into the directory table and return one current row per brewery.

    The batch is replayed to simulate a retry. ``outcome`` shows whether each brewery was inserted,
    updated or left unchanged.
    """
    initial_batch, latest_batch = split_at_latest_run(brewery_records(spark, data_dir))
    table = directory_table(spark, make_scratch_path(spark, "directory"))
    for batch, batch_id in [
        (initial_batch, "load1"),
        (latest_batch, "load2"),
        (latest_batch, "load2"),
    ]:
        upsert_directory(table, batch, batch_id)
    return table.read()


DIRECTORY_UPSERT_SQL = f"""
SELECT brewery_id, record_id, snapshot_at, name, type, city, state,
       CASE WHEN loaded_at < {sql.LATEST_SNAPSHOT_AT} THEN 'kept'
            WHEN first_loaded_at < {sql.LATEST_SNAPSHOT_AT} THEN 'updated' ELSE 'inserted' END AS outcome
FROM {sql.CURRENT_RECORDS}
JOIN (SELECT brewery_id, min(loaded_at) AS first_loaded_at FROM brewery_records GROUP BY ALL)
USING (brewery_id)
"""


def directory_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write an SCD Type 2 brewery history table from the snapshots.

    Returns one row per brewery and ``version_no``, valid from ``valid_from`` until ``valid_to``
    (null for the current version). This supports point-in-time lookups without reading snapshots.
    """
    periods = history.validity_periods(brewery_records(spark, data_dir))
    return store_table(periods, make_scratch_path(spark, "history"))


DIRECTORY_HISTORY_SQL = f"""
WITH marked AS (
    SELECT *, [name, type, city, state] IS DISTINCT FROM lag([name, type, city, state])
        OVER (PARTITION BY brewery_id ORDER BY snapshot_at) AS starts
    FROM {sql.LATEST_PER_SNAPSHOT}),
numbered AS (
    SELECT *, sum(starts::INT) OVER (PARTITION BY brewery_id ORDER BY snapshot_at)::INT
        AS version_no
    FROM marked)
SELECT brewery_id, version_no, name, type, city, state, min(snapshot_at) AS valid_from,
       lead(min(snapshot_at)) OVER (PARTITION BY brewery_id ORDER BY version_no) AS valid_to,
       count(*) AS snapshots
FROM numbered GROUP BY brewery_id, version_no, name, type, city, state
"""


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a change feed of listings added, removed or changed between consecutive snapshots.

    Returns one row per snapshot and affected brewery, with the new values, or the previous values
    for removals. ``changed_fields`` lists the fields that changed.
    """
    return history.change_feed(brewery_records(spark, data_dir))


SNAPSHOT_CHANGES_SQL = f"""
WITH listed AS (
    SELECT snapshot_at, brewery_id, [name, type, city, state] AS fields FROM {sql.LATEST_PER_SNAPSHOT}),
now AS (
    SELECT snapshot_at, brewery_id, fields AS new
    FROM listed JOIN {sql.RUN_CALENDAR} USING (snapshot_at) WHERE run_no > 1),
earlier AS (
    SELECT runs.snapshot_at, brewery_id, fields AS old
    FROM listed JOIN {sql.RUN_CALENDAR} AS runs ON listed.snapshot_at = previous_at)
SELECT snapshot_at, brewery_id,
       CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END
           AS change_kind,
       CASE WHEN change_kind = 'changed' THEN array_to_string(list_filter(
           ['name', 'type', 'city', 'state'], lambda f, i: old[i] IS DISTINCT FROM new[i]), ',') END
           AS changed_fields,
       coalesce(new, old)[1] AS name, coalesce(new, old)[2] AS type,
       coalesce(new, old)[3] AS city, coalesce(new, old)[4] AS state
FROM now FULL JOIN earlier USING (snapshot_at, brewery_id) WHERE old IS DISTINCT FROM new
"""


def gold_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down changes in brewery counts per type and city into additions, moves and removals.

    Returns one row per snapshot, type and city with at least one change.
    """
    return history.compute_group_changes(brewery_records(spark, data_dir))


GOLD_MOVEMENTS_SQL = f"""
WITH listed AS (
    SELECT snapshot_at, brewery_id, [type, city] AS place FROM {sql.LATEST_PER_SNAPSHOT}
    WHERE city IS NOT NULL),
now AS (
    SELECT snapshot_at, brewery_id, place AS new
    FROM listed JOIN {sql.RUN_CALENDAR} USING (snapshot_at) WHERE run_no > 1),
earlier AS (
    SELECT runs.snapshot_at, brewery_id, place AS old
    FROM listed JOIN {sql.RUN_CALENDAR} AS runs ON listed.snapshot_at = previous_at),
changes AS (
    FROM now FULL JOIN earlier USING (snapshot_at, brewery_id) WHERE old IS DISTINCT FROM new),
sides AS (
    SELECT snapshot_at, new AS place, old AS other, 1 AS step FROM changes WHERE new IS NOT NULL
    UNION ALL SELECT snapshot_at, old, new, -1 FROM changes WHERE old IS NOT NULL)
SELECT snapshot_at, place[1] AS type, place[2] AS city,
       count(*) FILTER (step = 1 AND other IS NULL) AS added,
       count(other) FILTER (step = 1) AS moved_in, count(other) FILTER (step = -1) AS moved_out,
       count(*) FILTER (step = -1 AND other IS NULL) AS removed, sum(step)::BIGINT AS net
FROM sides GROUP BY ALL
"""


def update_stamp_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the changes that an incremental fetch based on ``updated_at`` would miss.

    Returns one row per snapshot that contains a previously seen brewery.
    """
    return history.audit_update_timestamps(brewery_records(spark, data_dir))


UPDATE_STAMP_AUDIT_SQL = f"""
WITH listed AS (
    SELECT brewery_id, snapshot_at, {sql.utc_time("updated_at")} AS stamp,
           [name, type, city, state, street, postal_code, country, latitude, longitude, phone,
            website_url, founded_year] AS fields
    FROM {sql.LATEST_PER_SNAPSHOT}),
pairs AS (
    SELECT new.snapshot_at,
           new.stamp IS NOT NULL AND count(*) FILTER (old.stamp >= new.stamp) = 0 AS has_new_stamp,
           new.fields IS DISTINCT FROM arg_max(old.fields, old.snapshot_at) AS differs
    FROM listed AS new JOIN listed AS old
    ON new.brewery_id = old.brewery_id AND new.snapshot_at > old.snapshot_at
    GROUP BY new.brewery_id, new.snapshot_at, new.stamp, new.fields)
SELECT snapshot_at, count(*) AS compared, count(*) FILTER (differs) AS changed,
       count(*) FILTER (has_new_stamp) AS restamped,
       count(*) FILTER (differs AND NOT has_new_stamp) AS missed
FROM pairs GROUP BY snapshot_at
"""


def listing_lifespans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each brewery was first and last seen, and the number and length of its gaps.

    Returns one row per brewery. A ``missing_for`` well above ``longest_gap`` suggests that the
    listing was permanently removed.
    """
    return history.compute_lifespans(brewery_records(spark, data_dir))


LISTING_LIFESPANS_SQL = f"""
WITH seen AS (
    SELECT *, run_no - lag(run_no) OVER (PARTITION BY brewery_id ORDER BY run_no) - 1 AS missed
    FROM (SELECT DISTINCT brewery_id, snapshot_at FROM brewery_records WHERE brewery_id IS NOT NULL)
    JOIN {sql.RUN_CALENDAR} USING (snapshot_at))
SELECT brewery_id, min(snapshot_at) AS first_seen, max(snapshot_at) AS last_seen,
       count(*) AS snapshots_seen, 1 + count(*) FILTER (missed > 0) AS spells,
       coalesce(max(missed), 0) AS longest_gap,
       (SELECT count(*) FROM {sql.RUN_CALENDAR}) - max(run_no) AS missing_for
FROM seen GROUP BY brewery_id
"""


def type_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions between brewery types, such as from planning to micro or closed.

    Returns one row per pair of standardised types. ``share`` is the pair's fraction of all
    transitions out of ``from_type``.
    """
    return history.count_type_transitions(brewery_records(spark, data_dir))


TYPE_TRANSITIONS_SQL = f"""
WITH steps AS (
    SELECT brewery_id, {sql.standardised("type")} AS to_type,
           lag(to_type) OVER (PARTITION BY brewery_id ORDER BY snapshot_at) AS from_type
    FROM {sql.LATEST_PER_SNAPSHOT} WHERE trim(type, ' ') <> '')
SELECT from_type, to_type, count(*) AS transitions, count(DISTINCT brewery_id) AS breweries,
       count(*) / sum(count(*)) OVER (PARTITION BY from_type) AS share
FROM steps WHERE from_type <> to_type GROUP BY from_type, to_type
"""
