"""Tests for landing, reading, quarantining and archiving snapshots. Malformed data is synthetic."""

import json
import random
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql.types import StructType

from kegstack.operators import schema_discovery
from kegstack.operators.raw_records import extract_records, parse_json_permissive
from kegstack.plans.archive import archive_bronze, summarise_archive
from kegstack.plans.landing import land_responses
from kegstack.plans.quarantine import quarantine_lines
from kegstack.plans.steps import QualityError
from kegstack.sources.bronze import read_lines, snapshot_names
from tests.comparing import assert_rows
from tests.lake import (
    with_failing_column,
    write_file,
    write_snapshot,
    snapshot_name,
    get_file_mtimes,
)

MONDAY = datetime(2025, 3, 3, 6)
TUESDAY = datetime(2025, 3, 4, 6)


def read_bronze_cities(spark, bronze_dir, **options):
    records_df = extract_records(read_lines(spark, bronze_dir, **options))
    return sorted(row.city for row in records_df.collect())


def test_lands_first_successful_attempt_per_request(spark, make_responses, layers):
    responses_df = make_responses(
        [
            {"page_no": 1, "try_no": 3, "body": '{"city":"third try"}'},
            {"page_no": 1, "try_no": 1, "body": '[{"city":"cut off"},{"ci'},
            {"page_no": 1, "try_no": 2, "body": '{"city":"second try"}'},
            {"page_no": 1, "try_no": 2, "body": '{"city":"logged later"}'},
            {
                "page_no": 2,
                "try_no": 2,
                "body": '{"city":"error page"}',
                "status_code": 503,
            },
            {"page_no": 2, "try_no": 1, "body": None},
        ],
        run_at=MONDAY,
    )
    result = land_responses(responses_df, layers.bronze)

    assert result.snapshots == [snapshot_name("20250303060000")]
    assert read_bronze_cities(spark, layers.bronze) == ["second try"]
    assert_rows(result.unlanded, [(MONDAY, 2, 503, 2)])


def test_landing_preserves_raw_fields(make_responses, layers):
    page = [
        {
            "id": 10**30,
            "name": "two\n  lines",
            "gone": None,
            "depot": {"tags": [[], 1.5]},
        }
    ]
    land_responses(
        make_responses([{"body": json.dumps(page, indent=2)}]), layers.bronze
    )

    [part_file] = Path(layers.bronze).glob(f"{snapshot_name('*')}/part-*")
    assert [json.loads(line) for line in part_file.read_text().splitlines()] == [page]


def test_landing_leaves_earlier_snapshots_untouched(spark, make_responses, layers):
    land_responses(
        make_responses([{"body": '{"city":"A"}'}], run_at=MONDAY), layers.bronze
    )
    mtimes_before = get_file_mtimes(layers.bronze)
    rerun_rows = [{"body": '{"city":"B"}'}, {"run_at": TUESDAY, "body": '{"city":"C"}'}]
    result = land_responses(make_responses(rerun_rows, run_at=MONDAY), layers.bronze)

    assert result.snapshots == [snapshot_name("20250304060000")]
    assert result.unlanded.isEmpty()
    assert mtimes_before.items() <= get_file_mtimes(layers.bronze).items()
    assert read_bronze_cities(spark, layers.bronze) == ["A", "C"]


def test_failed_landing_leaves_no_snapshot(spark, make_responses, layers):
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        land_responses(
            with_failing_column(make_responses([{"body": "{}"}]), "body"), layers.bronze
        )
    assert snapshot_names(spark, layers.bronze) == []


def test_reads_files_and_directories_matching_snapshot_pattern(spark, layers):
    write_snapshot(layers.bronze, "1", [{"city": "A"}, {"city": "B"}])
    write_file(layers.bronze, snapshot_name("2"), '{"city":"A"}\r\n\n{"city":"C"}')
    write_file(layers.bronze, f"{snapshot_name('3')}/part-0", '{"city":"D"}\n')
    for ignored_name in (f"{snapshot_name('4')}.tmp", f"copy_of_{snapshot_name('1')}"):
        write_file(layers.bronze, ignored_name, '{"city":"stray"}')

    records_df = extract_records(read_lines(spark, layers.bronze), keep=["file_name"])
    expected = [
        (snapshot_name(timestamp), city)
        for timestamp, city in ("1A", "1B", "2A", "2C", "3D")
    ]
    assert_rows(records_df.select("file_name", "city"), expected)


def test_indented_json_requires_multi_line_option(spark, layers):
    write_snapshot(layers.bronze, "1", [{"city": "A"}, {"city": "B"}], indent=2)
    assert read_bronze_cities(spark, layers.bronze) == []
    assert read_bronze_cities(spark, layers.bronze, multi_line=True) == ["A", "B"]


def test_malformed_line_yields_no_partial_records(spark, layers):
    line = '[{"city":"A"},{"city":'
    write_file(layers.bronze, snapshot_name("1"), line)
    parsed_df = parse_json_permissive(read_lines(spark, layers.bronze), "line_text")
    assert_rows(
        parsed_df.select("city", "is_corrupt", "corrupt_record"), [(None, True, line)]
    )


def test_strict_mode_fails_after_quarantining_invalid_lines(
    spark, make_table, tmp_path
):
    rows = [
        {"line_id": line_id, "file_name": snapshot_name("1"), "line_text": text}
        for line_id, text in enumerate(["{}", " \t", "[7]", "{"])
    ]
    valid_df = make_table("bronze_lines", rows[:2])
    mixed_df = make_table("bronze_lines", rows)

    assert quarantine_lines(valid_df, str(tmp_path / "sound"), strict=True).isEmpty()
    with pytest.raises(QualityError, match="all_lines_readable"):
        quarantine_lines(mixed_df, str(tmp_path / "mixed"), strict=True)
    quarantined_df = spark.read.parquet(str(tmp_path / "mixed")).select(
        "line_id", "reason"
    )
    assert_rows(quarantined_df, [(2, "not_records"), (3, "invalid_json")])


def test_archive_has_typed_column_for_every_field(spark, layers, tmp_path):
    first = {
        "id": 1,
        "taps": 3,
        "mixed": 1,
        "tags": [],
        "depot": {"city": "X"},
        "county": None,
    }
    second = {
        "id": "a",
        "Taps": 1.5,
        "mixed": "",
        "tags": ["t"],
        "depot": {"open": True},
    }
    write_snapshot(layers.bronze, "1", [first])
    write_snapshot(layers.bronze, "2", [second])
    archive_bronze(spark, layers.bronze, (tmp_path / "archive").as_uri())

    archive_df = spark.read.parquet(str(tmp_path / "archive")).drop(
        "name", "type", "city", "state"
    )
    assert archive_df.dtypes == [
        ("id", "string"),
        ("Taps", "double"),
        ("county", "string"),
        ("depot", "struct<city:string,open:boolean>"),
        ("mixed", "string"),
        ("tags", "array<string>"),
        ("taps_", "bigint"),
        ("other_fields", "map<string,string>"),
    ]
    assert sorted(map(tuple, archive_df.collect())) == [
        ("1", None, None, ("X", None), "1", [], 3, {}),
        ("a", 1.5, None, (None, True), "", ["t"], None, {}),
    ]


def test_numeric_types_widen_to_fit_literals(spark, layers):
    cases = {
        "long": ("-0", str(2**63 - 1), "bigint"),
        "wide": ("1", str(2**63), "decimal"),
        "vast": ("1", "9" * 39, "double"),
        "point": ("1", "1.0", "double"),
        "overflow": ("1e2", "1e400", "double"),
        "quoted": ("1", '"1"', "string"),
    }
    lines = [
        f'{{"{name}":{value}}}'
        for name, (*values, _) in cases.items()
        for value in values
    ]
    write_file(layers.bronze, snapshot_name("1"), "\n".join(lines))
    expected = [(name, data_type, 2) for name, (*_, data_type) in cases.items()]
    assert_rows(
        schema_discovery.infer_field_types(read_lines(spark, layers.bronze)), expected
    )


def test_duplicate_json_key_uses_last_value(spark, layers):
    write_file(
        layers.bronze, snapshot_name("1"), '{"city":"A","n":"x","city":"B","n":1}'
    )
    field_types_df = schema_discovery.infer_field_types(
        read_lines(spark, layers.bronze)
    )
    assert_rows(field_types_df, [("city", "string", 1), ("n", "bigint", 1)])
    assert read_bronze_cities(spark, layers.bronze) == ["B"]
    archive_df = archive_bronze(spark, layers.bronze, layers.silver)
    assert_rows(archive_df.select("city", archive_df["n"].cast("string")), [("B", "1")])


def test_archive_preserves_fields_with_conflicting_types(spark, layers, tmp_path):
    rng = random.Random(0)
    scalars = [
        None,
        True,
        0,
        1.0,
        -0.25,
        1e300,
        1e-30,
        2**63,
        10**40,
        "",
        "7",
        "NaN",
        '"\\',
    ]
    keys = ["a", "A", "b", "", "a.b", "`", "x y:<z>", "OBJECT<", "é", "1", "select"]

    def generate_value(depth: int):
        size = rng.randrange(3)
        if depth == 0 or rng.random() < 0.2:
            return rng.choice(scalars)
        if depth % 2:
            return [generate_value(depth - 1) for _ in range(size)]
        return {key: generate_value(depth - 1) for key in rng.sample(keys, size)}

    records = [
        {"id": n, **{f"f{k}": generate_value(k % 4) for k in range(300)}}
        for n in range(3)
    ]
    write_snapshot(layers.bronze, "1", records)
    archive_df = archive_bronze(spark, layers.bronze, str(tmp_path / "archive"))

    def get_non_null_fields(record: dict) -> set[str]:
        return {name for name, value in record.items() if value is not None}

    assert archive_df.filter("size(other_fields) > 0").isEmpty()
    archived_rows = sorted(
        archive_df.drop("other_fields").collect(), key=lambda row: row.id
    )
    assert [get_non_null_fields(row.asDict()) for row in archived_rows] == [
        get_non_null_fields(record) for record in records
    ]


def test_archive_fails_on_schema_mismatch(spark, layers, tmp_path, monkeypatch):
    write_snapshot(layers.bronze, "1", [{"taps": "many"}])
    narrow_schema = StructType().add("taps", "long")
    monkeypatch.setattr(
        schema_discovery, "infer_record_schema", lambda *args: narrow_schema
    )
    with pytest.raises(Exception, match="does not fit the inferred schema"):
        archive_bronze(spark, layers.bronze, str(tmp_path / "archive"))


def test_archive_preserves_all_fields_of_wide_records(spark, layers, tmp_path):
    wide_record = {f"key{n}": n for n in range(10_001)}
    long_name = "n" * 50_001
    write_snapshot(
        layers.bronze,
        "1",
        [{"id": 1, **wide_record}, *[{"by_id": wide_record, long_name: 1.5}] * 2],
    )
    archive_df = archive_bronze(spark, layers.bronze, str(tmp_path / "archive"))

    assert len(archive_df.columns) == 5 + schema_discovery.TYPED_COLUMNS + 1
    flat, nested, _ = (
        row.asDict() for row in archive_df.orderBy(archive_df["id"].desc()).collect()
    )
    all_fields = flat | flat["other_fields"]
    assert {name: int(all_fields[name]) for name in wide_record} == wide_record
    assert (json.loads(nested["by_id"]), nested["other_fields"]) == (
        wide_record,
        {long_name: "1.5"},
    )
    assert_rows(
        summarise_archive(archive_df).select("field_count"), [(10_002,), (2,), (2,)]
    )


def test_archive_preserves_numeric_literals_in_strings(spark, layers, tmp_path):
    line = '{"city":1.50,"mixed":1e3,"deep":[1e400,"x"],"sum":{"a":0.10000000000000000001}}'
    write_file(layers.bronze, snapshot_name("1"), line + '\n{"mixed":""}')
    archive_df = archive_bronze(spark, layers.bronze, str(tmp_path / "archive")).filter(
        "city > ''"
    )
    actual_df = archive_df.selectExpr("city", "mixed", "deep", "string(sum.a)")
    assert_rows(actual_df, [("1.50", "1e3", '[1e400,"x"]', "0.10000000000000000001")])


def test_quarantines_excessive_nesting_only_in_curated_fields(make_table, tmp_path):
    nested_array = "[" * 1_500 + "]" * 1_500
    rows = [
        {
            "line_id": line_id,
            "file_name": snapshot_name("1"),
            "line_text": f'{{"{field}":{nested_array}}}',
        }
        for line_id, field in enumerate(["unused", "city"])
    ]
    quarantined_df = quarantine_lines(
        make_table("bronze_lines", rows), str(tmp_path / "bad")
    )
    assert_rows(quarantined_df.select("line_id", "reason"), [(1, "too_deep")])
