"""Brewery history and change data capture derived from successive snapshots."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from kegstack.fields import CURATED_FIELDS, TEXT_FIELDS
from kegstack.functions.parsing import utc_time
from kegstack.functions.text import concat_matching_names, standardised
from kegstack.operators.cleaning import drop_null_cities
from kegstack.operators.joins import with_group_aggregates
from kegstack.operators.snapshots import (
    RECENCY_ORDER,
    filter_with_brewery_id,
    deduplicate_per_snapshot,
    build_run_calendar,
)


def merge_directory(existing: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Upsert a batch into the existing directory, keeping the latest record for each brewery.

    ``outcome`` is 'inserted', 'updated', or 'kept' if the batch has no newer record.
    """
    columns = ("brewery_id", *RECENCY_ORDER, *CURATED_FIELDS)
    combined = filter_with_brewery_id(batch).select(
        *columns, F.lit(False).alias("is_stored")
    )
    if existing is not None:
        combined = combined.union(existing.select(*columns, F.lit(True)))
    outcome = (
        F.when(F.col("newest.is_stored"), "kept")
        .when(F.col("was_stored"), "updated")
        .otherwise("inserted")
    )
    return (
        combined.groupBy("brewery_id")
        .agg(
            F.max(F.struct(*RECENCY_ORDER, "is_stored", *CURATED_FIELDS)).alias(
                "newest"
            ),
            F.bool_or("is_stored").alias("was_stored"),
        )
        .select("brewery_id", "newest.*", outcome.alias("outcome"))
        .drop("is_stored")
    )


def validity_periods(records: DataFrame) -> DataFrame:
    """Build SCD Type 2 history, with one row per version of a brewery's curated fields.

    A version is valid until the next one starts; absence from a snapshot does not close it.
    """
    history_window = _brewery_history_window()
    values = F.struct(*CURATED_FIELDS)
    version_starts = (
        deduplicate_per_snapshot(records, CURATED_FIELDS)
        .select(
            "*",
            F.row_number().over(history_window).alias("record_no"),
            F.count("*").over(Window.partitionBy("brewery_id")).alias("records"),
            values.eqNullSafe(F.lag(values).over(history_window)).alias("is_unchanged"),
        )
        .filter(~F.col("is_unchanged"))
    )
    next_start = F.coalesce(
        F.lead("record_no").over(history_window), F.col("records") + 1
    )
    return version_starts.select(
        "brewery_id",
        F.row_number().over(history_window).alias("version_no"),
        *CURATED_FIELDS,
        F.col("snapshot_at").alias("valid_from"),
        F.lead("snapshot_at").over(history_window).alias("valid_to"),
        (next_start - F.col("record_no")).alias("snapshots"),
    )


def change_feed(records: DataFrame) -> DataFrame:
    """Return the listings added, removed or changed between consecutive snapshots."""
    differences = concat_matching_names(
        {
            name: ~F.col(name).eqNullSafe(F.lag(name).over(_brewery_history_window()))
            for name in CURATED_FIELDS
        }
    )
    has_changed = F.col("continues") & (F.col("differences") != "")
    events = F.array(
        F.when(F.col("arrives"), _change_event("snapshot_at", "added")),
        F.when(has_changed, _change_event("snapshot_at", "changed")),
        F.when(F.col("leaves"), _change_event("next_run", "removed")),
    )
    changed_fields = F.when(F.col("change_kind") == "changed", F.col("differences"))
    listings = deduplicate_per_snapshot(records, CURATED_FIELDS).withColumn(
        "differences", differences
    )
    return (
        _with_presence_flags(listings, build_run_calendar(records))
        .select(F.inline(events), "brewery_id", "differences", *CURATED_FIELDS)
        .filter(F.col("change_kind").isNotNull())
        .withColumn("changed_fields", changed_fields)
        .select(
            "snapshot_at",
            "brewery_id",
            "change_kind",
            "changed_fields",
            *CURATED_FIELDS,
        )
    )


def compute_group_changes(records: DataFrame) -> DataFrame:
    """Break down the change in brewery count per type and city since the previous snapshot.

    ``net`` is ``added + moved_in - moved_out - removed``. As in the gold layer, breweries without
    a city are excluded. Groups with no changes are omitted.
    """
    group = F.col("group")
    old_group = F.col("old_group").alias("group")
    has_moved = F.col("continues") & (group != F.col("old_group"))
    events = F.array(
        F.when(F.col("arrives"), _change_event("snapshot_at", "added", group)),
        F.when(has_moved, _change_event("snapshot_at", "moved_in", group)),
        F.when(has_moved, _change_event("snapshot_at", "moved_out", old_group)),
        F.when(F.col("leaves"), _change_event("next_run", "removed", group)),
    )
    change_kinds = ("added", "moved_in", "moved_out", "removed")
    listings = (
        drop_null_cities(deduplicate_per_snapshot(records, ["type", "city"]))
        .withColumn("group", F.struct("type", "city"))
        .withColumn("old_group", F.lag(group).over(_brewery_history_window()))
    )
    return (
        _with_presence_flags(listings, build_run_calendar(records))
        .select(F.inline(events))
        .filter(F.col("change_kind").isNotNull())
        .groupBy("snapshot_at", "group.type", "group.city")
        .agg(
            *(
                F.count_if(F.col("change_kind") == kind).alias(kind)
                for kind in change_kinds
            )
        )
        .withColumn("net", F.expr("added + moved_in - moved_out - removed"))
    )


def audit_update_timestamps(records: DataFrame) -> DataFrame:
    """Measure, per snapshot, how reliably ``updated_at`` advances when any field changes.

    Each record is ``compared`` with the brewery's previous one. It is ``restamped`` if its
    timestamp is valid and later than all previous ones for that brewery. ``missed`` counts records
    that ``changed`` without being restamped, which an incremental load on ``updated_at`` would skip.
    """
    history_window = _brewery_history_window()
    updated_at = F.col("stamp")
    content = F.to_json(
        F.array(*(name for name in TEXT_FIELDS if name != "updated_at"))
    )
    comparison_columns = {
        "digest": F.unhex(F.md5(content)),
        "stamp": utc_time("updated_at"),
    }
    high_watermark = F.max(updated_at).over(
        history_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        deduplicate_per_snapshot(
            records.withColumns(comparison_columns), list(comparison_columns)
        )
        .select(
            "snapshot_at",
            F.lag("snapshot_at").over(history_window).alias("seen_before"),
            (F.col("digest") != F.lag("digest").over(history_window)).alias("changed"),
            F.coalesce(updated_at > high_watermark, updated_at.isNotNull()).alias(
                "restamped"
            ),
        )
        .filter(F.col("seen_before").isNotNull())
        .groupBy("snapshot_at")
        .agg(
            F.count("*").alias("compared"),
            F.count_if("changed").alias("changed"),
            F.count_if("restamped").alias("restamped"),
            F.count_if(F.col("changed") & ~F.col("restamped")).alias("missed"),
        )
    )


def compute_lifespans(records: DataFrame) -> DataFrame:
    """Compute when each brewery was first and last seen, and its gaps measured in snapshots."""
    run_numbers = F.col("seen_in")
    gaps = F.transform(
        run_numbers, lambda run_no, index: run_no - F.get(run_numbers, index - 1) - 1
    )
    return (
        filter_with_brewery_id(records)
        .join(build_run_calendar(records), "snapshot_at")
        .groupBy("brewery_id")
        .agg(
            F.min("snapshot_at").alias("first_seen"),
            F.max("snapshot_at").alias("last_seen"),
            # The set is bounded: at most one element per run, regardless of row count.
            F.sort_array(F.collect_set("run_no")).alias("seen_in"),
            F.min(F.col("runs") - F.col("run_no")).alias("missing_for"),
        )
        .withColumn("gaps", F.filter(gaps, lambda gap: gap > 0))
        .select(
            "brewery_id",
            "first_seen",
            "last_seen",
            F.size(run_numbers).cast("bigint").alias("snapshots_seen"),
            (F.size("gaps") + 1).cast("bigint").alias("spells"),
            F.coalesce(F.array_max("gaps"), F.lit(0)).alias("longest_gap"),
            "missing_for",
        )
    )


def count_type_transitions(records: DataFrame) -> DataFrame:
    """Count transitions between standardised brewery types, skipping records with a null type."""
    transitions = (
        deduplicate_per_snapshot(records, ["type"])
        .select("brewery_id", "snapshot_at", standardised("type").alias("to_type"))
        .filter(F.col("to_type").isNotNull())
        .withColumn("from_type", F.lag("to_type").over(_brewery_history_window()))
        .filter(F.col("from_type") != F.col("to_type"))
        .groupBy("from_type", "to_type")
        .agg(
            F.count("*").alias("transitions"),
            F.count_distinct("brewery_id").alias("breweries"),
        )
    )
    return (
        with_group_aggregates(
            transitions, ["from_type"], F.sum("transitions").alias("leaving")
        )
        .withColumn("share", F.col("transitions") / F.col("leaving"))
        .drop("leaving")
    )


def _brewery_history_window() -> WindowSpec:
    return Window.partitionBy("brewery_id").orderBy("snapshot_at")


def _with_presence_flags(listings: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add ``arrives``, ``continues`` and ``leaves`` flags from a brewery's presence in adjacent runs.

    Uses lag and lead over each brewery's history to avoid joining snapshots to each other.
    """
    seen_before = F.col("seen_before")
    seen_next = F.col("seen_next")
    return (
        listings.withColumn(
            "seen_before", F.lag("snapshot_at").over(_brewery_history_window())
        )
        .withColumn("seen_next", F.lead("snapshot_at").over(_brewery_history_window()))
        .join(calendar, "snapshot_at")
        .withColumn("arrives", ~seen_before.eqNullSafe(F.col("previous_run")))
        .withColumn("continues", seen_before == F.col("previous_run"))
        .withColumn("leaves", ~seen_next.eqNullSafe(F.col("next_run")))
    )


def _change_event(time_column: str, kind: str, *extra_columns: Column) -> Column:
    event_time = F.col(time_column).alias("snapshot_at")
    return F.struct(event_time, F.lit(kind).alias("change_kind"), *extra_columns)
