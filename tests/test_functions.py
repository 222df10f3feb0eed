"""Unit tests for column expressions. Malformed inputs and contact details are synthetic."""

import json
import math
import random
import unicodedata
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from kegstack.fields import text_schema
from kegstack.functions import contacts, geo, json_text, parsing, text, times


@pytest.fixture
def check(spark):
    """Return a helper that asserts an expression maps each input string to its expected value."""

    def assert_maps(expression, expected: dict):
        input_df = spark.range(1).select(F.explode(F.lit(list(expected))).alias("text"))
        assert (
            dict(input_df.select("text", expression(F.col("text"))).collect())
            == expected
        )

    return assert_maps


def test_only_objects_and_arrays_of_objects_are_records(check):
    counts = {"{}": 1, "[]": 0, " [ {}, {} ]\r\n": 2, '{"a":[1,{"b":null}]}': 1}
    non_records = [
        None,
        "",
        "null",
        "7",
        '"x"',
        "[1]",
        "[null]",
        "[{},2]",
        "[[{}]]",
        "{},{}",
        "{} x",
    ]
    malformed = [
        '{"a":',
        "[{},{",
        "{'a':1}",
        '{"a":NaN}',
        '{"a":01}',
        '{"a":1,}',
        "[{}]]",
    ]
    check(json_text.record_count, {**counts, **dict.fromkeys(non_records + malformed)})


def test_record_count_matches_strict_parser_on_fuzzed_json(check):
    def count_records(line: str) -> int | None:
        try:
            value = json.loads(line)
        except ValueError:
            return None
        records = value if isinstance(value, list) else [value]
        return (
            len(records)
            if all(isinstance(record, dict) for record in records)
            else None
        )

    rng = random.Random(0)
    record = '{"name":"a \\"b\\"","n":-1.5e3,"tags":[true,null],"depot":{"city":"x"}}'
    lines = set()
    for _ in range(600):
        line = rng.choice([record, f"[{record}, {{}}]"])
        offset = rng.randrange(len(line) + 1)
        lines.add(
            line[:offset]
            + rng.choice('{}[],:"\\ 0')
            + line[offset + rng.randrange(3) :]
        )
    check(json_text.record_count, {line: count_records(line) for line in lines})


def test_fields_are_top_level_case_sensitive_and_parsed_as_strings(check):
    cities = {
        '{"city":"S\\u00e3o"}': "São",
        '{"city":""}': "",
        '{"city":123}': "123",
        '{"city":true}': "true",
        '{"city":["a"]}': '["a"]',
        '{"City":"A","depot":{"city":"B"}}': None,
    }
    check(
        lambda line: json_text.parse_records(line, text_schema(["city"]))[0]["city"],
        cities,
    )


@pytest.mark.parametrize(
    "record_type", [text_schema(["city"]), json_text.RECORD_MAP_TYPE]
)
def test_preserves_numeric_literals(check, record_type):
    literals = [
        "1.50",
        "1e3",
        "12345678.90",
        "1e400",
        "-0",
        "0." + "12" * 40,
        '[1.0,{"a":-2E+1}]',
    ]
    cities = {
        f'{{"name":"\\"1.50", "city" : {literal}}}': literal for literal in literals
    }
    cities |= {'{"\\u0063ity":1.50}': "1.50", '{"city":"1.50","n":2.0}': "1.50"}
    malformed = [
        '{"city":1.50,2:3}',
        '{"city":1.50,"n":01}',
        '{"city":1.}',
        '{"city":1.5 2}',
    ]
    expected = cities | dict.fromkeys(malformed)
    check(lambda line: json_text.parse_records(line, record_type)[0]["city"], expected)


@pytest.mark.parametrize(
    "record_type", [text_schema(["city"]), json_text.RECORD_MAP_TYPE]
)
def test_parser_limits_do_not_reject_valid_lines(check, record_type):
    long_name = json.dumps('é"' * 30_000, ensure_ascii=False)
    extra_fields = [
        f'"n":{"7" * 1_001}',
        f'"n":{"[" * 998}{"]" * 998}',
        f'"{"n" * 50_001}":1',
    ]
    cities = {
        f'[{{{field},"city":"A"}}]': "A"
        for field in [*extra_fields, f"{long_name} : {long_name}"]
    }
    cities[f'{{"city":{{{long_name}:1.0}}}}'] = f"{{{long_name}:1.0}}"
    cities[f'{{"city":"A","n":{long_name}:1}}'] = None
    check(lambda line: json_text.parse_records(line, record_type)[0]["city"], cities)
    check(json_text.record_count, {line: city and 1 for line, city in cities.items()})


def test_is_json_distinguishes_valid_from_malformed_json(check):
    expected = {
        "null": True,
        " 7 ": True,
        "[1]": True,
        "7 7": False,
        "": False,
        None: False,
    }
    check(json_text.is_json, expected)


def test_single_line_json_preserves_spaces_and_escapes_in_values(check):
    check(
        json_text.on_one_line, {'[\r\n  {"a": "  x\\n  y"}\n]': '[{"a": "  x\\n  y"}]'}
    )


def test_parses_plain_decimals(check):
    invalid = [None, "", "NaN", "Infinity", "1,5", "1e3", ".5", "5.", "1d", "5\n", "٥"]
    check(
        parsing.plain_decimal,
        {" -1.50 ": -1.5, "+200": 200.0, **dict.fromkeys(invalid)},
    )


def test_parses_plain_integers(check):
    invalid = [None, "", "2011.0", "2147483648", "9" * 40, "20 11"]
    valid = {" +2011 ": 2011, "-2147483648": -(2**31), "0" * 30 + "7": 7}
    check(parsing.plain_integer, {**valid, **dict.fromkeys(invalid)})


def test_parses_timestamps_to_utc_regardless_of_session_time_zone(check):
    valid = {
        "2024-02-29": datetime(2024, 2, 29),
        "2025-03-09T02:30:00Z": datetime(2025, 3, 9, 2, 30),
        "2025-01-01T00:00:00.25+05:30": datetime(2024, 12, 31, 18, 30, 0, 250000),
    }
    invalid = [
        "2025-02-29",
        "2025-01-01T10:00:00",
        "2025-01-01T00:00:00+18:01",
        "2025",
        None,
    ]
    check(parsing.utc_time, {**valid, **dict.fromkeys(invalid)})


def test_compact_timestamps_round_trip(check):
    valid = {timestamp: timestamp for timestamp in ("20250309023000", "00010101000000")}
    invalid = dict.fromkeys(["20250230060000", "20250101240000", "2025", "", None])
    check(
        lambda timestamp: times.format_compact_timestamp(
            times.parse_compact_timestamp(timestamp)
        ),
        {**valid, **invalid},
    )


def test_standardisation_only_lowercases_and_trims_spaces(check):
    check(
        text.standardised,
        {"  SÃO  Brevim ": "são  brevim", "\tA\n": "\ta\n", "  ": None},
    )


def test_accent_removal_matches_canonical_decomposition(check):
    def strip_accents(name: str) -> str:
        decomposed = unicodedata.normalize("NFD", name)
        return "".join(char for char in decomposed if not "\u0300" <= char <= "\u036f")

    names = [
        "São",
        "Sa\u0303o",
        "Ångström",
        "Ørsted",
        "Зелйворск",
        "한국",
        "がき",
        "ﬁn",
        "🍺",
        "",
    ]
    check(
        text.without_accents,
        {None: None, **{name: strip_accents(name) for name in names}},
    )


def test_phone_key_normalises_phone_numbers(check):
    invalid = dict.fromkeys([None, "", "999-111", "000-000-0000", "٩٩٩١١١٢٢٢"])
    check(contacts.phone_key, {"+(999) 111-2": "9991112", **invalid})


def test_site_key_extracts_normalised_host(check):
    valid = {" HTTPS://WWW.A.example/x ": "a.example", "www.www.a?b.c": "www.a"}
    invalid = dict.fromkeys([None, "www.none", "none/a.html", "http://"])
    check(contacts.site_key, {**valid, **invalid})


@pytest.mark.parametrize(
    ("a", "b", "degrees"),
    [
        ((0, 179.5), (0, -179.5), 1),
        ((89, 0), (89, 180), 2),
        ((10, 20), (-10, -160), 180),
    ],
)
def test_great_circle_distance_handles_antimeridian_pole_and_antipodes(
    spark, a, b, degrees
):
    [distance] = (
        spark.range(1).select(geo.great_circle_km(*map(F.lit, (*a, *b)))).first()
    )
    assert distance == pytest.approx(math.radians(degrees) * geo.EARTH_RADIUS_KM)
