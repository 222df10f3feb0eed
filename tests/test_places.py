"""Tests for addresses, city spellings, coordinates and districts. All addresses are synthetic."""

import random
import re
import unicodedata
from collections import defaultdict

import pytest

from kegstack.operators.addresses import standardise_addresses
from kegstack.operators.aliases import check_state_aliases
from kegstack.operators.coordinates import repair_coordinates
from kegstack.operators.districts import find_districts
from kegstack.queries.estimates import CITY_SIZES_SQL
from kegstack.queries.places import (
    ADDRESSES_SQL,
    address_standardisation,
    city_spelling_variants,
)
from tests import brute_force
from tests.comparing import assert_matches_sql, assert_rows, run_sql

STREET_CASES = {
    "12 Mill St": ("12", "Mill Street", None, "12 Mill Street"),
    "  MILL   street 12 ": ("12", "Mill Street", None, "12 Mill Street"),
    "Mill St. 36, ste b": ("36", "Mill Street", "Suite B", "36 Mill Street, Suite B"),
    "Unit 4, 7-9 Oak Rd": ("7-9", "Oak Road", "Unit 4", "7-9 Oak Road, Unit 4"),
    "5 Oak Ave #12": ("5", "Oak Avenue", "Unit 12", "5 Oak Avenue, Unit 12"),
    "Rear of 17a Kiln Ln": ("17A", "Kiln Lane", "Rear", "Rear of 17A Kiln Lane"),
    "3 St Olaf Dr NW": ("3", "St Olaf Drive NW", None, "3 St Olaf Drive NW"),
    "8 5th Ave": ("8", "5th Avenue", None, "8 5th Avenue"),
    "Route 66": (None, "Route 66", None, "Route 66"),
    "Mühlweg 2": ("2", "Mühlweg", None, "2 Mühlweg"),
    " , ": (None, None, None, None),
    None: (None, None, None, None),
}

POSTAL_CODE_CASES = {
    "01234": ("01234", None),
    " 01234-5678": ("01234", "5678"),
    "012345678": ("01234", "5678"),
    "zz1 9zz": ("ZZ19ZZ", None),
    "n/a": (None, None),
    None: (None, None),
}


def test_parses_street_address_components(make_records):
    result = standardise_addresses(
        make_records([{"street": line} for line in STREET_CASES])
    )
    parsed = result.select(
        "street", "house_number", "street_name", "unit", "standard_street"
    )
    assert_rows(parsed, [(line, *expected) for line, expected in STREET_CASES.items()])


def test_standardises_postal_codes(make_records):
    result = standardise_addresses(
        make_records([{"postal_code": code} for code in POSTAL_CODE_CASES])
    )
    parsed = result.select("postal_code", "standard_postal_code", "postal_extension")
    assert_rows(
        parsed, [(code, *expected) for code, expected in POSTAL_CODE_CASES.items()]
    )


def test_standardisation_preserves_all_addresses_and_is_idempotent(spark, data_dir):
    result = address_standardisation(spark, data_dir)
    addresses = result.select("brewery_id", "street", "postal_code", "row_count")
    assert_matches_sql(addresses, ADDRESSES_SQL, data_dir)

    standardised = result.select("standard_street", "standard_postal_code")
    restandardised = standardise_addresses(standardised.toDF("street", "postal_code"))
    assert_rows(restandardised.select(*standardised.columns), standardised.collect())


def test_spelling_variants_match_python_reference(spark, data_dir):
    _, city_sizes = run_sql(CITY_SIZES_SQL, data_dir)
    spellings_by_key = defaultdict(list)
    for city, size in city_sizes:
        unaccented = re.sub("[\u0300-\u036f]", "", unicodedata.normalize("NFD", city))
        spellings_by_key[re.sub(" +", " ", unaccented.lower()).strip(" ")].append(
            (-size, city)
        )
    expected = [
        (city, key, -negated_size, min(spellings)[1])
        for key, spellings in spellings_by_key.items()
        for negated_size, city in spellings
        if key and len(spellings) > 1
    ]
    assert_rows(city_spelling_variants(spark, data_dir), expected)


def test_coordinate_repairs_are_validated_against_city_centre(make_records, make_table):
    cases = {
        ("Elm", "10.1", "120"): (10.1, 120.0, None, "near_city"),
        (" elm", "120,5", "10,5"): (10.5, 120.5, "decimal_comma,swapped", "near_city"),
        ("Elm", "40", "50"): (40.0, 50.0, None, "far_from_city"),
        ("Ash", "40", "50"): (40.0, 50.0, None, "unverified"),
        ("Ash", "120", "10"): (None, None, None, "unusable"),
        ("Elm", "0", "0"): (None, None, None, "unusable"),
        ("Elm", " ", None): (None, None, None, "missing"),
    }
    records = make_records(
        [dict(zip(("city", "latitude", "longitude"), case)) for case in cases]
    )
    centre = {"city_id": 1, "city": "Elm", "latitude": 10.0, "longitude": 120.0}
    repaired = repair_coordinates(records, make_table("known_cities", [centre]))
    assert_rows(
        repaired.drop("distance_km"),
        [(n, *row) for n, row in enumerate(cases.values())],
    )


def test_state_aliases_are_validated_against_unambiguous_cities(
    make_records, make_table
):
    city_states = [("Elm", "Orb"), ("Twin", "Orb"), ("Twin", "Vel")]
    known_cities = [
        {"city_id": n, "city": city, "state": state}
        for n, (city, state) in enumerate(city_states)
    ]
    aliases = [
        {
            "alias_id": 1,
            "field_name": "state",
            "raw_value": "OR",
            "standard_value": "Orb",
        },
        {
            "alias_id": 2,
            "field_name": "state",
            "raw_value": "OB",
            "standard_value": "Vel",
        },
    ]
    records = [{"city": "Elm", "state": state} for state in ("Orb", "OR", "OB", "O.")]
    result = check_state_aliases(
        make_records([*records, {"city": "Twin", "state": "X"}]),
        make_table("known_cities", known_cities),
        make_table("value_aliases", aliases),
    )
    assert_rows(
        result.select("state", "verdict"),
        [
            ("or", "confirmed"),
            ("ob", "contradicted"),
            ("o.", "unlisted"),
            ("x", "no_evidence"),
        ],
    )


@pytest.mark.parametrize("cell_limit", [4, 10_000])
def test_districts_match_brute_force_clustering(make_records, cell_limit):
    rng = random.Random(0)

    def generate_points(count, centre_lat, centre_lon, lat_spread, lon_spread):
        for _ in range(count):
            latitude = min(90, centre_lat + rng.uniform(-lat_spread, lat_spread))
            longitude = (
                centre_lon + rng.uniform(-lon_spread, lon_spread) + 180
            ) % 360 - 180
            yield f"{latitude:.6f}", f"{longitude:.6f}"

    coordinates = [
        *generate_points(300, 10, 20, 0.004, 0.004),
        *generate_points(250, 10, 20, 0.04, 0.04),
        *generate_points(100, -16, 180, 0.02, 0.02),
        *generate_points(60, 89.99, 0, 0.012, 180),
        *[("10.004", "20.004")] * 50,
    ]
    records = make_records(
        [{"latitude": lat, "longitude": lon} for lat, lon in coordinates]
    )
    expected = brute_force.cluster_districts(
        [(float(lat), float(lon)) for lat, lon in coordinates]
    )

    assert {point_type for _, _, point_type, _ in expected} == {
        "core",
        "border",
        "outside",
    }
    assert_rows(find_districts(records, cell_limit=cell_limit), expected)
