"""Tests for WARC writing and record recovery. All pages and corruption are synthetic."""

import gzip
import random
from datetime import UTC, datetime
from io import BytesIO
from itertools import accumulate, pairwise

import pytest

from kegstack.llm import warc
from kegstack.llm.warc_format import (
    CorruptRecordError,
    Record,
    encode_record,
    salvage_records,
)
from kegstack.sources import scratch
from tests.comparing import assert_rows
from tests.llm.corpus import PAGES_SCHEMA, make_df, generate_words, join_words

CAPTURED_AT = datetime(2025, 3, 3, 6, tzinfo=UTC)


def make_warc_record(
    record_id: int, compress: bool, block: bytes | None = None
) -> bytes:
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": record_id,
        "WARC-Date": "2025-03-03",
    }
    return encode_record(
        fields, block or join_words(generate_words(record_id, 60)).encode(), compress
    )


def scan_records_and_gaps(data: bytes, **options) -> list[int | str]:
    """Return record IDs and gap reasons, asserting that their ranges cover every byte."""
    entries = list(salvage_records(BytesIO(data), len(data), **options))
    ranges = list(dict.fromkeys((start, stop) for start, stop, _ in entries))
    assert ranges == list(pairwise([*(start for start, _ in ranges), len(data)]))
    assert not data or ranges[0][0] == 0
    return [
        (
            str(entry)
            if isinstance(entry, CorruptRecordError)
            else int(entry.fields["warc-record-id"])
        )
        for *_, entry in entries
    ]


@pytest.mark.parametrize(
    ("compress", "harm", "reason"),
    [
        (True, lambda data: data[:-6] + b"\0\0" + data[-4:], "bad_gzip"),
        (True, lambda data: data[1:], "no_version_line"),
        (True, lambda data: gzip.compress(b"not a record"), "no_version_line"),
        (False, lambda data: data[:-10] + b"?" + data[-9:], "bad_digest"),
        (False, lambda data: data[:-100], "bad_length"),
        (False, lambda data: data[:25], "bad_header"),
        (False, lambda data: data.replace(b"Length: ", b"Length: -"), "bad_header"),
        (
            False,
            lambda data: data.replace(b"Length: ", b"Length: 9999999"),
            "truncated",
        ),
        (False, lambda data: b"WARC/1.0\r\n\x1f\x8b\x08" * 3_000, "bad_header"),
    ],
)
def test_recovers_records_after_corrupt_record(compress, harm, reason):
    first, second, third = (
        make_warc_record(record_id, compress) for record_id in range(3)
    )
    assert scan_records_and_gaps(first + harm(second) + third) == [0, reason, 2]
    assert scan_records_and_gaps(first + second + third[:-5]) == [0, 1, "truncated"]


@pytest.mark.parametrize("compress", [True, False])
def test_random_corruption_loses_only_affected_records(compress):
    rng = random.Random(0)
    records = [make_warc_record(record_id, compress) for record_id in range(12)]
    archive = b"".join(records)
    offsets = list(accumulate(map(len, records), initial=0))
    blocks = {
        entry.block for *_, entry in salvage_records(BytesIO(archive), len(archive))
    }
    for _ in range(300):
        start = rng.randrange(len(archive))
        stop = start + rng.choice([0, 1, 50, 900])
        data = (
            archive[:start]
            + rng.randbytes(rng.choice([0, 1, 50, 9_000]))
            + archive[stop:]
        )
        intact_ids = {
            n for n, (a, b) in enumerate(pairwise(offsets)) if b <= start or a >= stop
        }
        assert intact_ids <= {
            int(entry.fields["warc-record-id"])
            for *_, entry in salvage_records(BytesIO(data), len(data))
            if isinstance(entry, Record) and entry.fields["warc-record-id"].isdecimal()
        }
        entries = [entry for *_, entry in salvage_records(BytesIO(data), len(data))]
        assert {entry.block for entry in entries if isinstance(entry, Record)} <= blocks


def test_handles_nested_concatenated_and_oversized_records():
    assert scan_records_and_gaps(
        make_warc_record(
            1, False, block=make_warc_record(2, False) + make_warc_record(3, True)
        )
    ) == [1]
    assert scan_records_and_gaps(
        gzip.compress(make_warc_record(1, False) + make_warc_record(2, False))
        + make_warc_record(3, False)
    ) == [1, 2, 3]
    assert scan_records_and_gaps(
        make_warc_record(1, True, bytes(99_000)) + make_warc_record(2, True),
        limit=9_000,
    ) == ["too_large", 2]
    assert scan_records_and_gaps(b"") == []


@pytest.mark.parametrize(("compress", "broadcast_bytes"), [(True, 1 << 20), (False, 0)])
def test_edge_case_pages_round_trip(
    spark, tmp_path, monkeypatch, compress, broadcast_bytes
):
    monkeypatch.setattr(scratch, "BROADCAST_LIMIT_BYTES", broadcast_bytes)
    duplicate_page = "é\r\n\r\nWARC/1.1\r\n"
    long_page = join_words(generate_words("long", 300_000))
    responses = [
        (2, duplicate_page),
        (2, duplicate_page),
        (5, None),
        (6, ""),
        (7, long_page),
        (None, "alone"),
    ]
    revisits = [(3, duplicate_page), (None, duplicate_page)]
    url = "x://a b\r\nWARC-Type: é"
    escaped_url = "x://a%20b%0D%0AWARC-Type:%20%C3%A9"
    rows = [(n, url if n else None, page, 0) for n, page in responses + revisits]
    pages_df = make_df(spark, rows, f"{PAGES_SCHEMA}, key int")
    archive_dir = str(tmp_path / "a b%20")
    assert (
        warc.write_archives(
            pages_df, archive_dir, CAPTURED_AT, 1, compress, file_bytes=1
        )
        == 8
    )

    entries_df = warc.read_archives(spark, archive_dir)
    payloads = [(n, (page or "").encode()) for n, page in responses]
    assert_rows(
        entries_df.select("page_id", "payload"), payloads + [(3, None), (None, None)]
    )
    assert_rows(entries_df.select("url").distinct(), [(escaped_url,), (None,)])
    assert entries_df.select("file").distinct().count() == 8
    expected = [(n, len(payload), "response", None) for n, payload in payloads]
    expected += [(n, len(duplicate_page.encode()), "revisit", 2) for n, _ in revisits]
    index_df = warc.index_captures(entries_df)
    assert_rows(
        index_df.select("page_id", "payload_bytes", "record_type", "refers_to"),
        expected,
    )
    with pytest.raises(FileExistsError):
        warc.write_archives(pages_df, archive_dir, CAPTURED_AT)


def test_logs_gaps_and_skips_in_progress_files(spark, tmp_path):
    first, second, third = (make_warc_record(record_id, True) for record_id in range(3))
    (archive_dir := tmp_path / "archives").mkdir()
    (archive_dir / "a.warc.gz").write_bytes(first + second[3:] + third)
    (archive_dir / "_b.warc.gz.7").write_bytes(first)

    records_df, gaps_df = warc.salvage_archives(
        spark, str(archive_dir), str(tmp_path / "salvaged")
    )
    assert_rows(records_df.select("record_id"), [("0",), ("2",)])
    gap_location = f"file:{archive_dir}/a.warc.gz", len(first), len(second) - 3
    assert_rows(gaps_df, [(*gap_location, "no_version_line")])
