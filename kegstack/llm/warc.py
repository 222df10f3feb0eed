"""Write pages to WARC archives and read archives back, tolerating corruption.

Tasks stream files directly, so no file is loaded fully into memory. I/O goes through Arrow, which
supports mounted disks, HDFS, S3 and Google Cloud Storage. Each file is read by a single task.
Archives are conventionally about 1 GB each, and the writer targets that size.
"""

import logging
import re
import string
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from io import BufferedReader
from itertools import chain, count
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kegstack.llm.batches import arrow_schema, record_batch, add_package_to_worker_path
from kegstack.llm.warc_format import (
    MAX_RECORD_BYTES,
    CorruptRecordError,
    Record,
    encode_record,
    salvage_records,
    sha1_base32,
)
from kegstack.session import CONCURRENT_WRITER_OPTIONS, SKEW_OPTIONS, session_options
from kegstack.sources import files
from kegstack.sources.scratch import materialise, materialise_lookup

log = logging.getLogger(__name__)

FILE_BYTES = 1 << 30

_BUFFER_BYTES = 4 << 20
_PAGE_BATCH_SIZE = 256
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_TEMP_FILES_SCHEMA = "draft string, name string, records bigint"
_ENTRIES_SCHEMA = (
    "file string, offset bigint, length bigint, damage string, record_type string, "
    "record_id string, original_record_id string, page_id bigint, url string, captured_at string, "
    "payload binary, payload_digest string"
)


class SalvageResult(NamedTuple):
    """Valid archive ``records`` and the quarantined corrupt byte ranges (``gaps``) between them."""

    records: DataFrame
    gaps: DataFrame


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    compress: bool = True,
    file_bytes: int = FILE_BYTES,
) -> int:
    """Write one record per page to a new or empty directory and return the record count.

    The payload is ``html`` encoded as UTF-8, with null treated as empty. Payloads of at least
    ``min_revisit_bytes`` are deduplicated: the lowest ``page_id`` becomes the response record and
    the rest become revisit records. Null ids sort last, and rows tied for the lowest id are all
    responses. Spaces, control and non-ASCII characters in ``url`` are percent-encoded, and a null
    URL is omitted from the header. Other columns are ignored. Empty input produces no archives.

    Tasks write temporary files that readers skip. Only files from task attempts that Spark accepted
    are renamed at the end, so failed or duplicate attempts cannot lose or duplicate records.
    """
    spark = pages.sparkSession
    if files.list_visible_entries(spark, output_dir):
        raise FileExistsError(output_dir)
    files.make_folder(spark, output_dir)
    output_uri = files.qualify_path(spark, output_dir)
    date = f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            encode_record(*_build_page_record(page, date), compress)
            for batch in batches
            for start in range(0, len(batch), _PAGE_BATCH_SIZE)
            for page in batch.slice(start, _PAGE_BATCH_SIZE).to_pylist()
        )
        temp_files = _write_temp_files(
            records, output_uri, ".warc.gz" if compress else ".warc", file_bytes
        )
        yield record_batch(list(temp_files), schema)

    add_package_to_worker_path()
    captures = _with_originals(pages, min_revisit_bytes)
    schema = arrow_schema(_TEMP_FILES_SCHEMA)
    with session_options(spark, SKEW_OPTIONS):
        written_files = captures.mapInArrow(
            write_partition, _TEMP_FILES_SCHEMA
        ).collect()
    for file in written_files:
        files.move(
            spark, files.join(output_dir, file.draft), files.join(output_dir, file.name)
        )
    files.touch(spark, files.join(output_dir, "_SUCCESS"))
    return sum(file.records for file in written_files)


def read_archives(
    spark: SparkSession, path: str, max_record_bytes: int = MAX_RECORD_BYTES
) -> DataFrame:
    """Read plain or gzipped archives, with one row per valid record or corrupt byte range (gap).

    The rows cover every input byte, and each has a ``file``, ``offset`` and ``length``. The only
    other column set for a gap is ``damage``, its first validation error. A record or gzip member
    whose decompressed size exceeds ``max_record_bytes`` is reported as a ``too_large`` gap.

    Records have a ``record_type``, ``record_id``, ``page_id``, ``url``, ``captured_at``,
    ``payload`` and ``payload_digest``. Revisits have an ``original_record_id`` and no payload.
    """
    schema = arrow_schema(_ENTRIES_SCHEMA)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for uri in (uri for batch in batches for uri in batch["path"].to_pylist()):
            for entry in _read_file(uri, max_record_bytes):
                buffer.append(entry)
                buffered_bytes += len(entry.get("payload") or b"") + 1024
                if buffered_bytes >= _BUFFER_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer, schema)
                    buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, schema)

    add_package_to_worker_path()
    file_paths = spark.read.format("binaryFile").load(path).select("path")
    return file_paths.mapInArrow(read_partition, _ENTRIES_SCHEMA)


def salvage_archives(spark: SparkSession, path: str, output_dir: str) -> SalvageResult:
    """Write ``read_archives`` output to Parquet in one pass, with gaps in a separate partition."""
    kind = F.when(F.isnull("damage"), "records").otherwise("gaps")
    entries = read_archives(spark, path).withColumn("kind", kind)
    with session_options(spark, CONCURRENT_WRITER_OPTIONS):
        entries.write.partitionBy("kind").parquet(output_dir)
    stored = spark.read.schema(entries.schema).parquet(output_dir)
    return SalvageResult(
        stored.filter(F.col("kind") == "records").drop("kind", "damage"),
        stored.filter(F.col("kind") == "gaps").select(
            "file", "offset", "length", "damage"
        ),
    )


def index_captures(entries: DataFrame) -> DataFrame:
    """Build an index of response and revisit records with their full payload sizes.

    A revisit takes ``payload_bytes`` from the original response, and ``refers_to`` is that
    response's page id. Both are null if the response is missing.
    """
    captures = materialise(
        entries.filter(F.col("record_type").isin("response", "revisit"))
        .withColumn("own_bytes", F.octet_length("payload").cast("bigint"))
        .drop("payload"),
        "captures",
    )
    revisited_ids = (
        captures.select(F.col("original_record_id").alias("record_id"))
        .dropna()
        .distinct()
    )
    originals = (
        captures.filter(F.col("record_type") == "response")
        .join(revisited_ids, "record_id", "left_semi")
        .groupBy(F.col("record_id").alias("original_record_id"))
        .agg(
            F.min("page_id").alias("refers_to"),
            F.min("own_bytes").alias("original_bytes"),
        )
    )
    resolved = captures.join(
        materialise_lookup(originals, "originals"), "original_record_id", "left"
    )
    return resolved.select(
        "page_id",
        F.coalesce("own_bytes", "original_bytes").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        "refers_to",
        "url",
        "file",
        "offset",
    )


def _with_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return each page with its ``payload`` and, for revisits, the ``original`` it duplicates."""
    payloads = pages.select(
        "page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload")
    ).withColumn("key", F.unhex(F.sha2("payload", 256)))
    page = F.when(F.isnotnull("page_id"), F.struct("page_id", "url"))
    originals = (
        payloads.filter(F.octet_length("payload") >= min_revisit_bytes)
        .groupBy("key")
        .agg(F.min(page).alias("original"), F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
    )
    is_revisit = F.isnotnull("original") & ~F.col("original.page_id").eqNullSafe(
        F.col("page_id")
    )
    return payloads.join(
        materialise_lookup(originals, "originals"), "key", "left"
    ).select(
        "page_id",
        "url",
        "payload",
        F.when(is_revisit, F.col("original")).alias("original"),
    )


def _build_page_record(page: dict, date: str) -> tuple[dict, bytes]:
    payload = page["payload"]
    original = page["original"]
    digest = sha1_base32(payload)

    def build_record_id(row: dict) -> str:
        capture_key = repr((row["page_id"], row["url"], digest, date))
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, capture_key).urn}>"

    def encode_target_uri(row: dict) -> str | None:
        return row["url"] and quote(row["url"], safe=string.punctuation)

    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": build_record_id(page),
        "WARC-Date": date,
        "WARC-Target-URI": encode_target_uri(page),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http;msgtype=response",
        "Page-ID": page["page_id"],
    }
    if original:
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = build_record_id(original)
        fields["WARC-Refers-To-Target-URI"] = encode_target_uri(original)
        fields["WARC-Refers-To-Date"] = date
    http_header = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    ).encode()
    return fields, http_header if original else http_header + payload


def _write_temp_files(
    records: Iterator[bytes], output_uri: str, extension: str, file_bytes: int
) -> Iterator[tuple[str, str, int]]:
    file_system, root = _resolve_file_system(output_uri)
    task, file_counter = TaskContext.get(), count()
    for first_record in records:
        name = f"pages-{task.partitionId():06d}-{next(file_counter):04d}{extension}"
        temp_name = f"_{name}.{task.taskAttemptId()}"
        record_count = 0
        with file_system.open_output_stream(
            files.join(root, temp_name), None, _BUFFER_BYTES
        ) as stream:
            for record in chain([first_record], records):
                stream.write(record)
                record_count += 1
                if stream.tell() >= file_bytes:
                    break
        yield temp_name, name, record_count


def _read_file(uri: str, max_record_bytes: int) -> Iterable[dict]:
    file_system, path = _resolve_file_system(uri)
    with file_system.open_input_file(path) as raw:
        file = BufferedReader(raw, _BUFFER_BYTES)
        for start, stop, result in salvage_records(file, raw.size(), max_record_bytes):
            location = {"file": uri, "offset": start, "length": stop - start}
            if isinstance(result, CorruptRecordError):
                log.warning(
                    "quarantined bytes %d to %d of %s: %s", start, stop, uri, result
                )
                yield location | {"damage": str(result)}
            else:
                yield location | _record_to_entry(result)


def _record_to_entry(record: Record) -> dict:
    fields = record.fields
    page_id = re.fullmatch("-?[0-9]{1,19}", fields.get("page-id", ""))
    payload = None if fields["warc-type"] == "revisit" else record.payload
    header_digest = fields.get("warc-payload-digest", "").partition(":")[2] or None
    return {
        "record_type": fields["warc-type"],
        "record_id": fields["warc-record-id"],
        "original_record_id": fields.get("warc-refers-to"),
        "page_id": (
            int(page_id[0]) if page_id and -(2**63) <= int(page_id[0]) < 2**63 else None
        ),
        "url": fields.get("warc-target-uri"),
        "captured_at": fields["warc-date"],
        "payload": payload,
        "payload_digest": header_digest if payload is None else sha1_base32(payload),
    }


def _resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style (unescaped) URI to an Arrow file system and path."""
    scheme, _, rest = uri.partition(":")
    if scheme == "file":
        return LocalFileSystem(), "/" + rest.lstrip("/")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )
