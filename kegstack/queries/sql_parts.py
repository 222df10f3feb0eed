"""Shared SQL fragments for the ``*_SQL`` constants, the DuckDB equivalents of the queries.

The library never runs this SQL. Tests use it as the reference implementation for each query.
"""


def standardised(column: str) -> str:
    """Build SQL that lowercases and trims a column, converting blank strings to null."""
    return f"nullif(trim(lower({column}), ' '), '')"


def plain_decimal(column: str) -> str:
    """Build SQL that casts a plain decimal string to a double, or returns null."""
    trimmed = f"trim({column}, ' ')"
    return rf"CASE WHEN regexp_full_match({trimmed}, '[+-]?\d+(\.\d+)?') THEN {trimmed}::DOUBLE END"


def plain_integer(column: str, kind: str) -> str:
    """Build SQL that casts an integer string to ``kind``; null if malformed or out of range."""
    trimmed = f"trim({column}, ' ')"
    return rf"CASE WHEN regexp_full_match({trimmed}, '[+-]?\d+') THEN try_cast({trimmed} AS {kind}) END"


def utc_time(column: str) -> str:
    """Build SQL that parses an ISO date, or an ISO timestamp with an offset, to a UTC timestamp."""
    parts = rf"""regexp_extract(trim({column}, ' '),
        '^(\d{{4}}-\d\d-\d\d)(?:(T(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{{1,6}})?)'
            || '(?:Z|([+-])(\d\d):([0-5]\d)))?$',
        ['day', 'clock', 'sign', 'hours', 'minutes'])"""
    offset_minutes = (
        "coalesce(try_cast(part.hours AS INT) * 60 + try_cast(part.minutes AS INT), 0)"
    )
    return f"""list_transform([{parts}], lambda part:
        CASE WHEN {offset_minutes} <= 18 * 60 AND part.day >= '0001'
             THEN try_cast(part.day || part.clock AS TIMESTAMP)
                  - to_minutes(if(part.sign = '-', -1, 1) * {offset_minutes}) END)[1]"""


def json_records(column: str) -> str:
    """Build SQL that parses a JSON object or array of objects into a record list, else null."""
    elements = f"json_extract({column}, '$[*]')"
    return f"""CASE WHEN json_valid({column}) THEN CASE json_type({column})
        WHEN 'OBJECT' THEN [{column}::JSON]
        WHEN 'ARRAY' THEN CASE
            WHEN len(list_filter({elements}, lambda e: json_type(e) IS DISTINCT FROM 'OBJECT')) = 0
            THEN {elements} END END END"""


def great_circle_km(left: str, right: str) -> str:
    """Build SQL for the haversine distance in km between two rows with latitude and longitude."""
    return f"""2 * 6371 * asin(sqrt(least(1,
        pow(sin(radians({right}.latitude - {left}.latitude) / 2), 2)
        + cos(radians({left}.latitude)) * cos(radians({right}.latitude))
        * pow(sin(radians({right}.longitude - {left}.longitude) / 2), 2))))"""


def edit_distance(left: str, right: str) -> str:
    """Build SQL for Levenshtein distance by code point, mapping to ASCII as DuckDB counts bytes."""
    alphabet = f"array_to_string(list_sort(list_distinct(string_split({left} || {right}, ''))), '')"
    ascii_chars = "array_to_string(list_transform(range(1, 128), lambda code: chr(code::INT)), '')"
    return f"""levenshtein(
        translate({left}, {alphabet}, {ascii_chars}), translate({right}, {alphabet}, {ascii_chars}))"""


RECORD_FIELDS = """
    record ->> 'name' AS name, record ->> 'type' AS type,
    record ->> 'city' AS city, record ->> 'state' AS state"""

SNAPSHOT_LINES = f"""(
    SELECT *, {json_records("line_text")} AS records
    FROM bronze_lines WHERE file_name GLOB 'bronze_layer_breweries_*.json')"""

SNAPSHOT_TIME = r"""try_strptime(
    regexp_extract(file_name, '^bronze_layer_breweries_(\d{14})\.json$', 1), '%Y%m%d%H%M%S')"""

CITY_RECORD_COUNT = (
    "len(list_filter(records, lambda record: (record ->> 'city') IS NOT NULL))"
)

SNAPSHOT_RECORDS = f"""(
    SELECT file_name, record, {RECORD_FIELDS}
    FROM (SELECT file_name, unnest(records) AS record FROM {SNAPSHOT_LINES}))"""

ATTEMPTS = f"""(
    SELECT *, CASE WHEN status_code = 200 THEN {json_records("body")} END AS records
    FROM api_responses)"""

FIRST_SUCCESSFUL_ATTEMPTS = f"""(
    SELECT * FROM {ATTEMPTS} WHERE records IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_at, page_no ORDER BY try_no, response_id) = 1)"""

RECORDS_WITH_CITY = "(SELECT * FROM brewery_records WHERE city IS NOT NULL)"

LATEST_SNAPSHOT_AT = "(SELECT max(snapshot_at) FROM brewery_records)"

RUN_CALENDAR = """(
    SELECT snapshot_at, row_number() OVER runs AS run_no, lag(snapshot_at) OVER runs AS previous_at
    FROM (SELECT DISTINCT snapshot_at FROM brewery_records)
    WINDOW runs AS (ORDER BY snapshot_at))"""

CURRENT_RECORDS = """(
    SELECT * FROM brewery_records WHERE brewery_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY brewery_id ORDER BY snapshot_at DESC, record_id DESC) = 1)"""

CURRENT_STANDARDISED = f"""(
    SELECT brewery_id, {standardised("name")} AS name, {standardised("type")} AS type,
           {standardised("city")} AS city, {standardised("state")} AS state
    FROM {CURRENT_RECORDS})"""

CURRENT_WITH_COORDINATES = f"""(
    SELECT * FROM (
        SELECT brewery_id, {plain_decimal("latitude")} AS latitude,
               {plain_decimal("longitude")} AS longitude
        FROM {CURRENT_RECORDS})
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180 AND (latitude <> 0 OR longitude <> 0))"""

LATEST_PER_SNAPSHOT = """(
    SELECT * FROM brewery_records WHERE brewery_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY brewery_id, snapshot_at ORDER BY record_id DESC) = 1)"""

ALIASES = f"""(
    SELECT field_name, {standardised("raw_value")} AS spelling,
           arg_max({standardised("standard_value")}, alias_id) AS standard
    FROM value_aliases WHERE trim(standard_value, ' ') <> '' GROUP BY ALL)"""

CONTACTS = rf"""(
    WITH cleaned AS (
        SELECT brewery_id, regexp_replace(phone, '[^0-9]', '', 'g') AS digits,
               regexp_extract(regexp_replace(regexp_replace(
                   trim(lower(website_url), ' '), '^https?://', ''), '^www\.', ''), '^[^/?#]*')
                   AS host
        FROM {CURRENT_RECORDS})
    SELECT brewery_id, 'phone ' || digits AS contact FROM cleaned
    WHERE length(digits) >= 7 AND replace(digits, digits[1], '') <> ''
    UNION ALL SELECT brewery_id, 'site ' || host FROM cleaned WHERE contains(host, '.'))"""
