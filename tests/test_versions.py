"""Tests for versioned tables and the merges that rely on them."""

import pytest

from kegstack.plans import merges
from kegstack.sources.versions import VersionedTable
from tests.awkward_tables import RUNS
from tests.comparing import assert_rows
from tests.lake import with_failing_column, write_file, get_file_mtimes


@pytest.fixture
def table(spark, layers):
    return VersionedTable(spark, layers.gold, "id bigint")


def test_reads_previous_versions_by_number(spark, table):
    versions = [table.publish(spark.range(size), "daily").number for size in (1, 0, 3)]
    assert versions == [1, 2, 3]
    assert [table.read(version).count() for version in (*versions, None)] == [
        1,
        0,
        3,
        3,
    ]
    with pytest.raises(FileNotFoundError):
        table.read(4)


def test_unpublished_version_is_not_visible_to_readers(spark, table):
    table.publish(spark.range(1), "monday")
    # Simulate a partially written Parquet file.
    write_file(table.next_attempt("tuesday").path, "part-0.parquet", "PAR1")

    assert table.find(label="tuesday") is None
    assert table.read().count() == 1
    assert table.publish(spark.range(2), "tuesday").number == 2
    assert table.read(2).count() == 2


def test_rejects_path_traversal_in_label(spark, table):
    with pytest.raises(ValueError, match="label"):
        table.publish(spark.range(1), "../elsewhere")


def test_upsert_does_not_overwrite_newer_rows_with_late_data(
    spark, make_records, layers
):
    def make_record(record_id, brewery_id, run, city):
        keys = {
            "record_id": record_id,
            "brewery_id": brewery_id,
            "snapshot_at": RUNS[run],
        }
        return {**keys, "city": city}

    first_batch = [
        make_record(1, 1, 1, "newer"),
        make_record(2, 2, 0, "old"),
        make_record(3, 3, 0, "redelivered"),
    ]
    second_batch = [
        make_record(4, 1, 0, "late"),
        make_record(5, 2, 1, None),
        first_batch[2],
        make_record(6, 4, 0, "new"),
    ]
    directory = merges.directory_table(spark, layers.silver)
    merges.upsert_directory(directory, make_records(first_batch), "first")
    merges.upsert_directory(directory, make_records(second_batch), "second")

    unchanged = [(1, "newer", "kept"), (3, "redelivered", "kept")]
    changed = [(2, None, "updated"), (4, "new", "inserted")]
    assert_rows(
        directory.read().select("brewery_id", "city", "outcome"), unchanged + changed
    )


@pytest.mark.parametrize(
    ("table_at", "merge"),
    [
        (merges.directory_table, merges.upsert_directory),
        (merges.snapshot_gold_table, merges.merge_gold_counts),
    ],
)
def test_merge_is_atomic_and_idempotent(spark, make_records, layers, table_at, merge):
    table = table_at(spark, layers.gold)
    merge(table, make_records([{"brewery_id": 1, "city": "A"}]), "first")
    batch_df = make_records([{"brewery_id": 2, "city": "B"}])

    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        merge(table, with_failing_column(batch_df, "city"), "second")
    assert_rows(table.read().select("city"), [("A",)])

    merge_result = merge(table, batch_df, "second")
    mtimes_before = get_file_mtimes(layers.gold)
    assert merge(table, batch_df, "second") == merge_result
    assert get_file_mtimes(layers.gold) == mtimes_before
    assert_rows(table.read().select("city"), [("A",), ("B",)])
