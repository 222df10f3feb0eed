"""Tests that data quality checks detect their target issues and raise alerts."""

from datetime import datetime, timedelta

from kegstack.plans import alerting
from kegstack.plans.quarantine import validate_records
from kegstack.plans.transform import build_layers
from kegstack.queries.inputs import brewery_records
from kegstack.settings import CurationSettings, RunSettings
from kegstack.sources.gold import gold_schema, write_gold
from tests.comparing import assert_rows
from tests.lake import collect_alerts

DAYS = [datetime(2025, 1, day) for day in range(1, 8)]


def test_duplicated_gold_rows_fail_reconciliation(spark, make_records, layers):
    records = make_records([{"city": "A"}, {"city": None}])
    settings = RunSettings(layers)
    build_layers(records, settings)
    write_gold(
        spark.createDataFrame([(None, "A", 1)], gold_schema()), layers.gold, "append"
    )

    report = alerting.alert_on_failed_checks(records, settings)
    assert_rows(report.filter("NOT passed"), [("gold_sums_to_silver", 2, 1, False)])
    assert collect_alerts(spark, layers.alerts) == [
        ("check_failed", "gold_sums_to_silver")
    ]


def test_checks_pass_when_standardisation_drops_blank_cities(make_records, layers):
    records = make_records([{"city": "A"}, {"city": " "}])
    settings = RunSettings(layers, CurationSettings(standardise=True, location="state"))
    build_layers(records, settings)
    assert (
        alerting.alert_on_failed_checks(records, settings)
        .filter("NOT passed")
        .isEmpty()
    )


def test_union_of_accepted_and_quarantined_rows_equals_input(
    spark, awkward_dir, layers
):
    records = brewery_records(spark, awkward_dir)
    accepted, quarantined = validate_records(records, layers.silver)

    assert not accepted.isEmpty()
    assert accepted.filter(
        "brewery_id IS NULL OR trim(city) = '' OR type = 'pub'"
    ).isEmpty()
    assert_rows(accepted.union(quarantined.drop("reasons")), records.collect())


def test_fetch_alert_requires_four_failed_attempts(spark, make_responses, layers):
    def make_attempts(day, failure_count):
        statuses = [*[500] * failure_count, 200]
        attempts = enumerate(statuses, 1)
        return [
            {"run_at": day, "try_no": attempt, "status_code": code}
            for attempt, code in attempts
        ]

    responses = make_responses(
        make_attempts(DAYS[0], 3) + make_attempts(DAYS[1], 4), page_no=1, body="[]"
    )
    report = alerting.alert_on_failed_fetches(responses, layers.alerts)

    assert_rows(
        report.select("run_at", "failed_requests", "recovered_requests"),
        [(DAYS[1], 1, 1)],
    )
    assert collect_alerts(spark, layers.alerts) == [("fetch_failed", str(DAYS[1]))]


def test_each_unhealthy_snapshot_raises_one_alert(spark, make_records, layers):
    def make_snapshot(day, size=5, city="A", delay_hours=24):
        timestamps = {
            "snapshot_at": day,
            "loaded_at": day + timedelta(hours=delay_hours),
        }
        return [{**timestamps, "city": city}] * size

    rows = [
        *make_snapshot(DAYS[0]),
        *make_snapshot(DAYS[1], size=2),
        *make_snapshot(DAYS[2]),
        *make_snapshot(DAYS[3], city=None, delay_hours=25),
        *make_snapshot(DAYS[5]),
    ]
    alerting.alert_on_unhealthy_snapshots(make_records(rows), layers.alerts)

    expected_alerts = [("snapshot_unhealthy", str(DAYS[day])) for day in (1, 3, 5)]
    assert collect_alerts(spark, layers.alerts) == expected_alerts
