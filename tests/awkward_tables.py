"""Small input tables covering edge cases. All values are synthetic."""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from kegstack.fields import BREWERY_TYPES
from kegstack.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}

# Two runs start in the same second, and one falls in the spring DST gap of some time zones.
RUNS = [
    datetime(2025, 3, 5, 6),
    datetime(2025, 3, 6, 6, 0, 1, 250),
    datetime(2025, 3, 6, 6, 0, 1, 750000),
    datetime(2025, 3, 7, 18, 0, 1, 750000),
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 3, 12, 6),
]

CITIES = [
    *["Quellmoor", "quellmoor", " Quellmoor ", "Quelmoor", "Qeullmoor", "Quellmoor "],
    *[
        "São Brevim/Norte",
        "São Brevim/Norte",
        "Sao  Brevim/Norte",
        "Зелворск",
        "🍺town",
    ],
    *[None, "", "  ", "null", "0123", "123", "1e3", "2025-01-01", "..", "_x", ".y"],
    *[
        "a=b",
        "a%20b",
        "100%",
        "a:b",
        "a+b",
        "[x]",
        "{x,y}",
        "*",
        "o'x",
        "a\\b",
        "a\tb",
        "a\nb",
    ],
]

_VALUES = {
    "name": [
        *[
            "Mill Ales",
            "mill ales ",
            "Mill Ale",
            "Mall Alts",
            "Hill Ales Co",
            "Mill Äles",
        ],
        *[
            None,
            "",
            " ",
            "a",
            "ab",
            "🍺",
            "🍺🍺b",
            'The "Tap"',
            "two\nlines",
            "back\\slash",
        ],
        *["long " * 700 + "a", "long " * 700 + "bc", "long " * 700 + "defg"],
    ],
    "type": [
        *BREWERY_TYPES,
        "MICRO",
        " micro",
        "mikro",
        "pub",
        "\tnano",
        "",
        " ",
        None,
        None,
    ],
    "city": CITIES,
    "state": ["Orb", "orb ", "OR", "Vel/a", "Vélá", "07", "7", "", " ", None],
    "street": ["1 Mill St", "Mill Street 1", "", None],
    "postal_code": ["01234", "01234-5678", "n/a", None],
    "country": ["Veld", None],
    "phone": [
        "999-111-222",
        "(999) 111 222",
        "9991113330",
        "000-000-0000",
        "123",
        "٩٩٩١١١٢٢٢",
    ],
    "website_url": [
        "HTTP://WWW.a.example/x",
        " a.example?q",
        "www.b.example",
        "www.c",
        "none",
    ],
    "founded_year": [
        "1999",
        " +2011 ",
        "-5",
        "2011.0",
        "2147483648",
        "1999\n",
        "٢٠١١",
        "",
        None,
    ],
    "updated_at": [
        *[
            "2024-02-29",
            "2025-02-29",
            " 2025-03-09T02:30:00Z ",
            "2025-01-01T00:00:00.1+18:00",
        ],
        *["2025-01-01T00:00:00-18:01", "2025-01-01T24:00:00Z", "2025-01-01T23:59:60Z"],
        *[
            "2025-01-01T10:00:00",
            "2025-01-01T10:00:00.1234567Z",
            "1582-10-10",
            "2025",
            "",
            None,
        ],
        *["9999-12-31T10:00:00.999999-00:30", "0001-01-02", "2025-1-1", "2025-01-01\n"],
    ],
}

# A typical location, the antimeridian, the North Pole and the (0, 0) placeholder.
_CENTRES = [(10.0, 20.0), (-16.5, 180.0), (89.999, 0.0), (0.0, 0.0)]
_INVALID_COORDINATES = [
    None,
    "",
    "NaN",
    "10,5",
    "1e1",
    ".5",
    "5.",
    "0",
    "-0.0",
    "181",
    " 10.001 ",
    "+20",
]

_MALFORMED_TEXTS = [
    *[
        "",
        " \t",
        "[]",
        " [ ] ",
        "{}",
        "[{}]",
        "null",
        "7",
        '"text"',
        "true",
        "[1]",
        "[null]",
    ],
    *[
        '[{"city":"A"},2]',
        '[[{"city":"A"}]]',
        '[{"city":"A"},""]',
        '[{"city":"A"},null]',
    ],
    *[
        '{"city":"A"',
        '[{"city":"A"},{"ci',
        '{"city":"A"} x',
        '{"city":"A"}{"city":"B"}',
    ],
    *[
        '{"city":"A"},{"city":"B"}',
        '[{"city":"A"}],[]',
        '[{"city":"A"}]]',
        "{'city':'A'}",
    ],
    *[
        '{"city":"A","n":01}',
        '{"city":"A","x":"\\q"}',
        "<html>busy</html>",
        '{"city":"A"}\r',
    ],
    '[{"city":"A"}]],"closed":true}',
]

_EXTRA_FIELDS = {
    "id": [1, "x1", None],
    "city": [123, True, 1.5, ["a"], {"k": "v"}],
    "City": ["Elsewhere"],
    "locality": ["Fallback", "", None],
    "category": ["micro", "", None],
    "always_null": [None],
    "taps": [3, 2**63 - 1, -(2**63)],
    "huge": [2**63, 10**37, 4],
    "rating": [4, 4.5],
    "open": [True, False],
    "mixed": [1, "", "1", [], {}],
    "tags": [[], ["a", 'q"\\'], [None]],
    "depot": [{}, {"city": "Inner", "size": 2}, {"more": {"deep": [1.5]}}],
    "hollow": [{}],
    "dotted.name": ["v"],
    "odd `name`, (x)": ["v"],
    "_corrupt_record": ["not corrupt"],
    "error": ["none"],
}


def write_tables(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write the given rows as input tables. Omitted tables are empty and omitted values null."""
    for name, ddl in SCHEMAS.items():
        fields = [column.split() for column in ddl.split(", ")]
        schema = pa.schema([(field, _ARROW_TYPES[dtype]) for field, dtype in fields])
        table = pa.Table.from_pylist(tables.get(name, []), schema)
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate edge-case rows for every input table."""
    rng = random.Random(seed)
    ids = [*range(-10, 130), 2**63 - 1, -(2**63)]
    return {
        "brewery_records": _records(rng, ids),
        "bronze_lines": _random_lines(rng),
        "api_responses": _random_responses(rng),
        "pair_reviews": _random_review_pairs(rng, ids),
        "known_cities": _random_known_cities(rng),
        "value_aliases": _random_aliases(rng),
    }


def _random_listing(rng: random.Random) -> dict:
    listing = {field: rng.choice(values) for field, values in _VALUES.items()}
    if rng.random() < 0.3:
        listing["city"] = "Quellmoor"
    for contact_field in ("phone", "website_url"):
        if rng.random() < 0.85:
            listing[contact_field] = rng.choice(
                [None, f"999.000.{rng.randrange(50):03d}"]
            )
    lat, lon = rng.choice(_CENTRES)
    lon = (lon + rng.uniform(-0.015, 0.015) + 180) % 360 - 180
    lat = min(lat + rng.uniform(-0.015, 0.015), 90)
    for field, degrees in (("latitude", lat), ("longitude", lon)):
        listing[field] = (
            rng.choice(_INVALID_COORDINATES) if rng.random() < 0.1 else f"{degrees:.3f}"
        )
    return listing


def _records(rng: random.Random, ids: list[int]) -> list[dict]:
    rows = []
    for brewery_id in [*ids, *[7] * 20, *[None] * 5]:
        listing = _random_listing(rng)
        for run_at in RUNS:
            for _ in range(rng.choice([0, 1, 1, 1, 2])):
                if rng.random() < 0.3:
                    field = rng.choice(["name", "type", "city", "state"])
                    listing = {**listing, field: rng.choice(_VALUES[field])}
                delay = timedelta(hours=rng.choice([-1, 0, 0.0001, 1, 24, 25, 200]))
                timestamps = {"snapshot_at": run_at, "loaded_at": run_at + delay}
                rows.append({**listing, **timestamps, "brewery_id": brewery_id})
    rng.shuffle(rows)
    rows = [{**row, "record_id": record_id} for record_id, row in enumerate(rows, -20)]
    return rows + rng.choices(rows, k=60) + [rows[0]] * 100


def _random_json_text(rng: random.Random, indent: int | None = None) -> str:
    def make_record() -> dict:
        fields = {
            name: value
            for name, value in _random_listing(rng).items()
            if rng.random() < 0.9
        }
        for name in rng.sample(list(_EXTRA_FIELDS), rng.choice([0, 0, 1, 3])):
            fields[name] = rng.choice(_EXTRA_FIELDS[name])
        return fields

    payload = make_record() if rng.random() < 0.7 else [make_record() for _ in range(3)]
    return json.dumps(payload, ensure_ascii=rng.random() < 0.5, indent=indent)


def _random_lines(rng: random.Random) -> list[dict]:
    suffixes = [
        "20250305060000",
        "20250309023000",
        "20250230060000",
        "",
        "a b+%41:[1]*é",
    ]
    names = [f"bronze_layer_breweries_{suffix}.json" for suffix in suffixes]
    names += [f"{names[0]}.tmp", f"copy_of_{names[0]}", names[0].upper(), "_notes"]
    texts = [_random_json_text(rng) for _ in range(250)] + _MALFORMED_TEXTS * 4
    lines = [(rng.choice(names), text) for text in texts]
    lines += [
        ("bronze_layer_breweries_20250306060000.json", "[]"),
        ("bronze_layer_breweries_20250307060000.json", ""),
        ("bronze_layer_breweries_20250308060000.json", "{}"),
    ]
    return [
        {"line_id": line_id, "file_name": name, "line_text": text}
        for line_id, (name, text) in enumerate(lines + lines[:20])
    ]


def _random_responses(rng: random.Random) -> list[dict]:
    bodies = [_random_json_text(rng, rng.choice([None, 2])) for _ in range(120)]
    bodies += [*_MALFORMED_TEXTS, None, "\n[\r\n]\n"] * 3
    rng.shuffle(bodies)
    rows = []
    for response_id, body in enumerate(bodies):
        run_at = rng.choice(RUNS)
        rows.append(
            {
                "response_id": response_id,
                "run_at": run_at,
                "page_no": rng.randrange(-1, 14),
                "try_no": rng.randrange(7),
                "fetched_at": run_at
                + timedelta(seconds=rng.choice([0, 299.999999, 300, 4000])),
                "elapsed_ms": rng.choice([None, 0, 120, 2**31 - 1]),
                "status_code": (
                    503 if run_at == RUNS[0] else rng.choice([200] * 5 + [201, None])
                ),
                "body": body,
            }
        )
    return rows


def _random_review_pairs(rng: random.Random, ids: list[int]) -> list[dict]:
    return [
        {
            "review_id": review_id,
            "left_id": rng.choice([*ids, 999]),
            "right_id": rng.choice([*ids, *[7] * 40]),
            "is_same": rng.choice([True, False, None]),
        }
        for review_id in range(120)
    ]


def _random_known_cities(rng: random.Random) -> list[dict]:
    names = [city for city in CITIES if city is not None] + [
        "Quellmoore",
        "Quellm",
        "Зелворс",
    ]
    rows = []
    for i in range(40):
        lat, lon = rng.choice([*_CENTRES, (10.3, 20.0), (-16.5, -179.9), (None, 20.0)])
        rows.append(
            {
                "city_id": 40 - i,
                "city": rng.choice(names),
                "state": rng.choice(["Orb", "ORB", "Vélá", " ", None]),
                "latitude": lat,
                "longitude": lon + rng.choice([0, 0, 0, 360]),
            }
        )
    return rows


def _random_aliases(rng: random.Random) -> list[dict]:
    spellings = ["mikro", " MIKRO", "pub", "micro", "or", "OR ", "orb", " "]
    return [
        {
            "alias_id": alias_id,
            "field_name": rng.choice(
                ["type", "type", "state", "state", "Type", "city"]
            ),
            "raw_value": rng.choice(spellings),
            "standard_value": rng.choice([*spellings, None]),
        }
        for alias_id in range(30)
    ]
