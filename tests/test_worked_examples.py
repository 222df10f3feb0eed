"""Query tests with small inputs and hand-computed results, including ties and boundary cases.

All breweries, responses and malformed lines are synthetic.
"""

import math
from datetime import datetime, timedelta

import pytest

from kegstack.fields import TEXT_FIELDS
from kegstack.queries import catalogue
from tests.awkward_tables import write_tables
from tests.comparing import assert_rows
from tests.lake import snapshot_name

DAYS = [datetime(2025, 3, day, 6) for day in range(1, 9)]
D1, D2, D3 = DAYS[:3]
S1, S2, S3 = map(snapshot_name, "123")
HOUR = timedelta(hours=1)


def make_rows(columns: str, *rows: tuple, **defaults) -> list[dict]:
    return [defaults | dict(zip(columns.split(), row, strict=True)) for row in rows]


def records(columns: str, *rows: tuple, **defaults) -> dict[str, list[dict]]:
    """Build the brewery_records input. By default, each row is a distinct brewery on day 1."""
    base_rows = make_rows(
        columns, *rows, **{"snapshot_at": D1, "loaded_at": D1} | defaults
    )
    rows_with_ids = [
        {"record_id": n, "brewery_id": n, **row} for n, row in enumerate(base_rows)
    ]
    return {"brewery_records": rows_with_ids}


# On day 2, brewery 1 appears twice, brewery 2 is missing and brewery 3's city becomes null.
# Brewery 4 has an empty city, one row has a null brewery_id, and record 10 is duplicated.
DIRECTORY = records(
    "record_id brewery_id snapshot_at name type city state",
    (1, 1, D1, "A", "planning", "Elm", "Orb"),
    (2, 2, D1, "B", "micro", "Elm", "Orb"),
    (3, 3, D1, "C", "Micro ", "Ash", "OR"),
    (4, 4, D1, "D", None, "", None),
    (5, 1, D2, "A", "nano", "Elm", "Orb"),
    (6, 1, D2, "A", "micro", "Elm", "Orb"),
    (7, 3, D2, "C", "micro", None, "OR"),
    (8, None, D2, "E", "micro", "Ash", "Orb"),
    (9, 1, D3, "A", "micro", "Elm", "Orb"),
    (10, 2, D3, "B", "closed", "Ash", "Orb"),
    (10, 2, D3, "B", "closed", "Ash", "Orb"),
    (11, 5, D3, "F", "micro", "Ash", "Orb"),
)
ALIASES = make_rows(
    "alias_id field_name raw_value standard_value",
    (1, "state", "or", "Overruled"),
    (2, "state", " OR", "Orb"),
    (3, "type", "nano", "micro"),
    (4, "type", "planning", " "),
    (5, "city", "closed", "open"),
)
FETCH_LOG = {
    "api_responses": make_rows(
        "response_id run_at page_no try_no status_code body elapsed_ms",
        (1, D1, 1, 1, None, None, None),
        (2, D1, 1, 2, 200, '[{"id":1},{"id":2}]', 10),
        (3, D1, 1, 3, 200, '{"id":9}', 30),
        (4, D1, 2, 1, 200, '{"id":2}', 5),
        (5, D1, 3, 1, 200, "[]", 7),
        (6, D1, 4, 1, 200, "[1]", 9),
        (7, D1, 5, 1, 200, "[{}]", 10),
        (8, D2, 1, 1, 503, "[]", 1),
        (9, D3, 1, 1, 200, '{"id":1}', 2),
        fetched_at=D1,
    )
}
FILES = {
    "bronze_lines": make_rows(
        "line_id file_name line_text",
        (1, S1, '{"city":"A","county":null,"taps":1}'),
        (2, S2, "[]"),
        (3, S3, '[{"locality":"A","taps":"1"},{"taps":2}]'),
        (4, "copy.json", '{"city":"A","county":null,"taps":1}'),
        (5, "next.tmp", "[]"),
        (6, "next.tmp", "[{},{}]"),
        (7, "next.tmp", "{"),
    )
}
# 0.4 degrees of latitude is 44.5 km; 0.45 degrees is just over the 50 km limit.
PLACES = records(
    "brewery_id snapshot_at city latitude longitude",
    (1, D1, "Old Town", None, None),
    (1, D2, " ", "10", "20"),
    (2, D2, None, " 10.4", "20"),
    (3, D2, "", "10.45", "20"),
    (4, D2, None, "10,0", "20"),
    (5, D2, "Nortgate", None, None),
    type="micro",
    state="Orb",
) | {
    "known_cities": make_rows(
        "city_id city",
        (2, "Alike"),
        (1, "Northgate"),
        state="Orb",
        latitude=10.0,
        longitude=20.0,
    )
}

EXAMPLES = {
    "gold_view_type_totals": (
        DIRECTORY,
        [
            ("micro", 5, 2, 3),
            ("closed", 2, 1, 2),
            *(
                (brewery_type, 1, 1, 1)
                for brewery_type in ("planning", "Micro ", "nano", None)
            ),
        ],
    ),
    "gold_latest_snapshot": (
        DIRECTORY,
        [("micro", "Elm", D3, 1), ("closed", "Ash", D3, 2), ("micro", "Ash", D3, 1)],
    ),
    "gold_current_breweries": (
        DIRECTORY,
        [
            ("planning", "Elm", 1, 0),
            ("nano", "Elm", 1, 0),
            ("micro", "Elm", 3, 1),
            ("Micro ", "Ash", 1, 0),
            ("micro", "Ash", 2, 1),
            ("closed", "Ash", 2, 1),
            (None, "", 1, 1),
        ],
    ),
    "gold_standardised": (
        DIRECTORY | {"value_aliases": ALIASES},
        [
            ("planning", "orb", "elm", 1, 0),
            ("micro", "orb", "elm", 4, 1),
            ("micro", "orb", "ash", 3, 1),
            ("closed", "orb", "ash", 2, 0),
        ],
    ),
    "gold_location_rollup": (
        DIRECTORY,
        [
            ("city", False, "Orb", "Elm", "micro", 1),
            ("city", False, "Orb", "Ash", "micro", 1),
            ("city", False, "Orb", "Ash", "closed", 1),
            ("city", False, None, "", None, 1),
            ("city", True, "Orb", "Elm", None, 1),
            ("city", True, "Orb", "Ash", None, 2),
            ("city", True, None, "", None, 1),
            ("state", False, "Orb", None, "micro", 2),
            ("state", False, "Orb", None, "closed", 1),
            ("state", False, None, None, None, 1),
            ("state", True, "Orb", None, None, 3),
            ("state", True, None, None, None, 1),
            ("all", False, None, None, "micro", 2),
            ("all", False, None, None, "closed", 1),
            ("all", False, None, None, None, 1),
            ("all", True, None, None, None, 4),
        ],
    ),
    "gold_type_matrix": (
        DIRECTORY,
        [
            ("orb", "elm", 1, 0, 0, 0, 0, 0, 0, 1, "micro"),
            ("orb", "ash", 1, 0, 0, 0, 0, 1, 0, 2, "closed"),
        ],
    ),
    "gold_top_cities": (
        records(
            "type city",
            *(("micro", city) for city in "kjihgfedcbaK"),
            *[("Nano", "k")] * 3,
            (None, "a"),
        ),
        [
            ("micro", 1, "k", 2, 2 / 12, 0.5),
            *(
                ("micro", rank, city, 1, 1 / 12, 1.25)
                for rank, city in enumerate("abcdefghi", 2)
            ),
            ("nano", 1, "k", 3, 1.0, 3.0),
        ],
    ),
    "gold_snapshot_trend": (
        records(
            "brewery_id snapshot_at city",
            *[
                (1, D1, "A"),
                (1, D1, "B"),
                (2, D1, ""),
                (None, D1, "A"),
                (1, DAYS[7], "A"),
            ],
            *((1, day, None) for day in DAYS[1:7]),
        ),
        [
            (D1, None, None, 2, None, 2.0),
            (D2, None, None, 0, -2, 1.0),
            *((DAYS[n - 1], None, None, 0, 0, 2 / n) for n in (3, 4, 5, 6, 7)),
            (DAYS[7], None, None, 1, 1, 1 / 7),
        ],
    ),
    "directory_history": (
        DIRECTORY,
        [
            (1, 1, "A", "planning", "Elm", "Orb", D1, D2, 1),
            (1, 2, "A", "micro", "Elm", "Orb", D2, None, 2),
            (2, 1, "B", "micro", "Elm", "Orb", D1, D3, 1),
            (2, 2, "B", "closed", "Ash", "Orb", D3, None, 1),
            (3, 1, "C", "Micro ", "Ash", "OR", D1, D2, 1),
            (3, 2, "C", "micro", None, "OR", D2, None, 1),
            (4, 1, "D", None, "", None, D1, None, 1),
            (5, 1, "F", "micro", "Ash", "Orb", D3, None, 1),
        ],
    ),
    "snapshot_changes": (
        DIRECTORY,
        [
            (D2, 1, "changed", "type", "A", "micro", "Elm", "Orb"),
            (D2, 2, "removed", None, "B", "micro", "Elm", "Orb"),
            (D2, 3, "changed", "type,city", "C", "micro", None, "OR"),
            (D2, 4, "removed", None, "D", None, "", None),
            (D3, 2, "added", None, "B", "closed", "Ash", "Orb"),
            (D3, 3, "removed", None, "C", "micro", None, "OR"),
            (D3, 5, "added", None, "F", "micro", "Ash", "Orb"),
        ],
    ),
    "gold_movements": (
        DIRECTORY,
        [
            (D2, "planning", "Elm", 0, 0, 1, 0, -1),
            (D2, "micro", "Elm", 0, 1, 0, 1, 0),
            (D2, "Micro ", "Ash", 0, 0, 0, 1, -1),
            (D2, None, "", 0, 0, 0, 1, -1),
            (D3, "closed", "Ash", 1, 0, 0, 0, 1),
            (D3, "micro", "Ash", 1, 0, 0, 0, 1),
        ],
    ),
    "update_stamp_audit": (
        records(
            "brewery_id snapshot_at name phone updated_at",
            *((n, D1, "old", "1", "2025-01-02T00:00:00Z") for n in range(6)),
            (0, D2, "new", "1", None),
            (1, D2, "new", "1", "2025-01-01"),
            (2, D2, "new", "1", "2025-01-02T01:00:00+01:00"),
            (3, D2, "old", "2", "2025-01-02T00:00:00Z"),
            (4, D2, "new", "1", "2025-01-02T00:00:00.000001Z"),
            (5, D2, "old", "1", "2025-01-03"),
            (0, D3, "newer", "1", "2025-01-02"),
        ),
        [(D2, 6, 5, 2, 4), (D3, 1, 1, 0, 1)],
    ),
    "listing_lifespans": (
        DIRECTORY,
        [
            (1, D1, D3, 3, 1, 0, 0),
            (2, D1, D3, 2, 2, 1, 0),
            (3, D1, D2, 2, 1, 0, 1),
            (4, D1, D1, 1, 1, 0, 2),
            (5, D3, D3, 1, 1, 0, 0),
        ],
    ),
    "type_transitions": (
        records(
            "brewery_id snapshot_at type",
            *(
                (1, *listing)
                for listing in zip(DAYS, ["micro", "closed", "micro", "closed"])
            ),
            *((2, *listing) for listing in zip(DAYS, ["micro", " Micro", " ", "nano"])),
        ),
        [
            ("micro", "closed", 2, 1, 2 / 3),
            ("micro", "nano", 1, 1, 1 / 3),
            ("closed", "micro", 1, 1, 1.0),
        ],
    ),
    "silver_gold_reconciliation": (
        records(
            "type city", *(("nano", city) for city in ("A", "A", "", None)), (None, "A")
        ),
        [
            ("nano", "A", 2, 2, True),
            (None, "A", 1, 1, True),
            ("nano", "", 0, 1, False),
            ("nano", None, 1, 0, False),
        ],
    ),
    "field_profile": (
        records("name", *zip(["b", "a", "b", "a", " ", None, "🙂🙂"])),
        [
            (D1, "name", 7, 1, 1, 4, 2, "a", 2),
            *((D1, field, 7, 7, 0, 0, None, None, 0) for field in TEXT_FIELDS[1:]),
        ],
    ),
    "gold_cutoff_effects": (
        records(
            "city loaded_at",
            ("Elm", D1 + HOUR),
            ("Elm", D1 + HOUR + timedelta(microseconds=1)),
            ("Ash", D1 + 25 * HOUR),
            (None, D1 + 100 * HOUR),
        ),
        [
            (D1, 1, 3, 2, 2, 2, 1),
            (D1, 6, 3, 1, 2, 1, 1),
            (D1, 24, 3, 1, 2, 1, 1),
            (D1, 72, 3, 0, 2, 0, 0),
        ],
    ),
    "type_mix_drift": (
        records(
            "snapshot_at type",
            (D1, "micro"),
            *[(D2, "MICRO")] * 9,
            (D2, " "),
            (D3, "nano"),
        ),
        [(D2, D1, 0.1, 0.1, False), (D3, D2, 1.0, 1.0, True)],
    ),
    "fetch_retry_summary": (
        FETCH_LOG,
        [
            (D1, 1, "no_response", 1, 0, None, None),
            (D1, 1, "ok", 2, 2, 7.5, 10),
            (D1, 1, "empty", 1, 0, 7.0, 7),
            (D1, 1, "bad_body", 1, 0, 9.0, 9),
            (D1, 2, "ok", 1, 2, 10.0, 10),
            (D1, 3, "ok", 1, 1, 30.0, 30),
            (D2, 1, "http_error", 1, 0, 1.0, 1),
            (D3, 1, "ok", 1, 1, 2.0, 2),
        ],
    ),
    "fetch_completeness": (
        FETCH_LOG,
        [(D1, 5, 4, 4, 2, 1, None), (D2, 1, 0, 0, 0, 0, 0.0), (D3, 1, 1, 1, 1, 0, 0.5)],
    ),
    "bronze_schema_drift": (
        FILES,
        [
            (S3, "city", "string", None, "removed", True),
            (S3, "locality", None, "string", "added", False),
            (S3, "taps", "number", "number,string", "kinds_changed", False),
        ],
    ),
    "bronze_stray_files": (
        FILES,
        [("copy.json", 1, 1, 0, 0), ("next.tmp", 3, 2, 2, 2)],
    ),
    "missing_city_recovery": (
        PLACES,
        [
            (1, "Old Town", "history", None),
            (2, "Northgate", "coordinates", 6371 * math.radians(0.4)),
            (3, None, "none", None),
            (4, None, "none", None),
        ],
    ),
    "gold_repaired_cities": (
        PLACES,
        [("micro", "old town", 1, 1, 0), ("micro", "northgate", 2, 1, 1)],
    ),
}


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_returns_expected_rows(spark, tmp_path, name):
    tables, expected = EXAMPLES[name]
    assert_rows(catalogue()[name](spark, write_tables(tmp_path, tables)), expected)
