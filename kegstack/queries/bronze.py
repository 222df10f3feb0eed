"""Queries that inspect the raw bronze JSON: records, schema and corrupt lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kegstack.operators.fetch_log import HTTP_OK
from kegstack.operators.raw_records import (
    compare_non_snapshot_files,
    parse_json_permissive,
    drop_blank_lines,
)
from kegstack.operators.schema_discovery import infer_field_types, detect_schema_drift
from kegstack.plans.quarantine import quarantine_lines
from kegstack.queries import sql_parts as sql
from kegstack.queries.inputs import api_responses, read_snapshot_lines
from kegstack.sources.bronze import is_snapshot_name, snapshot_time
from kegstack.sources.scratch import make_scratch_path
from kegstack.sources.tables import read_table


def bronze_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all snapshots into one DataFrame, including source file names and corrupt lines.

    Returns one row per record and one per corrupt line, with its raw text in ``corrupt_record``.
    ``snapshot_at`` is parsed from the file name.
    """
    snapshot_at = snapshot_time(F.col("file_name")).alias("snapshot_at")
    lines = drop_blank_lines(read_snapshot_lines(spark, data_dir))
    timestamped_lines = lines.select("file_name", snapshot_at, "line_text")
    return parse_json_permissive(timestamped_lines, "line_text").drop("is_corrupt")


BRONZE_SCAN_SQL = rf"""
SELECT file_name, {sql.SNAPSHOT_TIME} AS snapshot_at, name, type, city, state, corrupt_record
FROM (
    SELECT * FROM {sql.SNAPSHOT_RECORDS}
    UNION ALL BY NAME
    SELECT file_name, line_text AS corrupt_record FROM {sql.SNAPSHOT_LINES}
    WHERE records IS NULL AND NOT regexp_full_match(line_text, '[ \t]*'))
"""


def bronze_document_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each HTTP 200 response body as a single JSON document, flagging corrupt bodies.

    Unlike the landing step, this includes every attempt with status 200. Returns one row per
    record, and one with ``is_corrupt`` set for each body that is not an object or array of objects.
    """
    ok_responses = api_responses(spark, data_dir).filter(
        F.col("status_code") == HTTP_OK
    )
    return parse_json_permissive(
        ok_responses.select("response_id", "body"), "body"
    ).drop("corrupt_record")


BRONZE_DOCUMENT_SCAN_SQL = f"""
SELECT response_id, {sql.RECORD_FIELDS}, false AS is_corrupt
FROM (SELECT response_id, unnest(records) AS record FROM {sql.ATTEMPTS})
UNION ALL BY NAME
SELECT response_id, true AS is_corrupt FROM {sql.ATTEMPTS} WHERE status_code = 200 AND records IS NULL
"""


def bronze_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine snapshot lines that cannot be parsed as records, with a rejection reason.

    Other jobs silently skip these lines. Returns the quarantine table, one row per line with its
    original text. Blank lines are not quarantined.
    """
    lines = read_table(spark, data_dir, "bronze_lines")
    return quarantine_lines(lines, make_scratch_path(spark, "quarantine"))


BRONZE_QUARANTINE_SQL = rf"""
SELECT line_id, file_name, line_text,
       CASE WHEN json_valid(line_text) THEN 'not_records' ELSE 'invalid_json' END AS reason
FROM {sql.SNAPSHOT_LINES} WHERE records IS NULL AND NOT regexp_full_match(line_text, '[ \t]*')
"""


def bronze_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each field in the snapshots and count its non-null values.

    Returns one row per top-level field, including fields that are always null.
    """
    return infer_field_types(read_snapshot_lines(spark, data_dir))


FIELD_VALUES_SQL = f"""
SELECT file_name, unnest(json_keys(record)) AS field_name,
       unnest(json_extract(record, '$.*')) AS value, nullif(json_type(value), 'NULL') AS kind
FROM {sql.SNAPSHOT_RECORDS}
"""

BRONZE_SCHEMA_INFERENCE_SQL = rf"""
WITH typed AS (
    SELECT field_name, CASE
        WHEN regexp_full_match(value::VARCHAR, '-?\d{{1,38}}')
            THEN if(try_cast(value::VARCHAR AS BIGINT) IS NULL, 'decimal', 'bigint')
        WHEN kind = 'VARCHAR' THEN 'string' WHEN kind = 'OBJECT' THEN 'struct'
        ELSE lower(kind) END AS own_type
    FROM ({FIELD_VALUES_SQL}))
SELECT field_name,
       CASE WHEN count(DISTINCT own_type) = 1 THEN min(own_type)
            WHEN bool_and(own_type IN ('bigint', 'decimal')) THEN 'decimal'
            WHEN bool_and(own_type IN ('bigint', 'decimal', 'double')) THEN 'double'
            ELSE 'string' END AS inferred_type,
       count(own_type) AS value_count
FROM typed GROUP BY field_name
"""


def bronze_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect added fields, removed fields and type changes between consecutive snapshots.

    A renamed field reads as null instead of failing a job. Returns one row per snapshot and field
    whose JSON types changed. ``is_required`` flags the fields that silver needs.
    """
    return detect_schema_drift(read_snapshot_lines(spark, data_dir))


BRONZE_SCHEMA_DRIFT_SQL = f"""
WITH listed AS (
    SELECT file_name, field_name, array_to_string(list_sort(list(DISTINCT CASE
        WHEN kind = 'VARCHAR' THEN 'string'
        WHEN kind IN ('ARRAY', 'BOOLEAN', 'OBJECT') THEN lower(kind)
        ELSE 'number' END)), ',') AS kinds
    FROM ({FIELD_VALUES_SQL}) WHERE kind IS NOT NULL GROUP BY ALL),
files AS (
    SELECT file_name, lag(file_name) OVER (ORDER BY file_name) AS previous_file
    FROM (SELECT DISTINCT file_name FROM {sql.SNAPSHOT_RECORDS})),
now AS (SELECT listed.* FROM listed JOIN files USING (file_name) WHERE previous_file IS NOT NULL),
earlier AS (
    SELECT files.file_name, field_name, kinds AS previous_kinds
    FROM listed JOIN files ON listed.file_name = previous_file)
SELECT file_name, field_name, previous_kinds, kinds,
       CASE WHEN previous_kinds IS NULL THEN 'added' WHEN kinds IS NULL THEN 'removed'
            ELSE 'kinds_changed' END AS drift,
       field_name IN ('name', 'type', 'city', 'state') AS is_required
FROM now FULL JOIN earlier USING (file_name, field_name)
WHERE kinds IS DISTINCT FROM previous_kinds
"""


def bronze_stray_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List non-snapshot files in bronze and check them for data missing from the snapshots.

    No job reads these files. Returns one row per file. A file with no ``unseen_records`` is a
    redundant copy; any other may be a misnamed snapshot.
    """
    lines = read_table(spark, data_dir, "bronze_lines")
    is_snapshot = is_snapshot_name(F.col("file_name"))
    return compare_non_snapshot_files(
        lines.filter(~is_snapshot), lines.filter(is_snapshot)
    )


BRONZE_STRAY_FILES_SQL = f"""
WITH strays AS (
    SELECT file_name, coalesce(len({sql.json_records("line_text")}), 0) AS held,
           line_text NOT IN (SELECT line_text FROM {sql.SNAPSHOT_LINES}) AS unseen
    FROM bronze_lines WHERE line_id NOT IN (SELECT line_id FROM {sql.SNAPSHOT_LINES}))
SELECT file_name, count(*) AS lines, sum(held)::BIGINT AS records,
       count(*) FILTER (unseen) AS unseen_lines, sum(if(unseen, held, 0))::BIGINT AS unseen_records
FROM strays GROUP BY file_name
"""
