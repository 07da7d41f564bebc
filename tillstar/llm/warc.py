"""Write web pages to WARC archives, and read archives as a table of payload chunks.

A record of any size is split into rows keyed by ``record_id`` and ``chunk_no``, each with a running digest.
Tasks hold only a few chunks in memory, and a record's last row gives its total size and digest without
reassembling the payload.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import string
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm import warc_format
from tillstar.llm.corpus import apply_row_changes, row_key
from tillstar.operators.batches import Batches, Columns, rows_to_columns, map_partitions
from tillstar.operators.joins import lookup_join
from tillstar.sources.files import FileStore, resolve_file_system
from tillstar.sources.scratch import ScratchSpace, materialize

CHUNK_BYTES = 2**20
ARCHIVE_BYTES = 2**28
"""Size at which the writer rolls over to a new archive. Each archive is read by a single task."""

MANIFEST = "manifest.parquet"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Maps chunk table columns to their source WARC header fields.
_HEADER_FIELDS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "captured_at": "warc-date",
    "refers_to": "warc-refers-to",
    "stated_digest": "warc-payload-digest",
    "page_id": "page-id",
}
_CHUNK_SCHEMA = "chunk_no int, is_last boolean, bytes_so_far bigint, digest_so_far string, data binary"
_BUFFER_BYTES = 2**22
_ROW_BYTES = 2**10


def _make_record_id(key: dict) -> str:
    return (
        f"<{uuid.uuid5(uuid.NAMESPACE_URL, 'page:{id}:{content}'.format(**key)).urn}>"
    )


def _write_page(
    stream: BinaryIO, page: dict, payload: pa.Buffer, captured_at: str
) -> None:
    original_key = page["original"]
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    http_header = warc_format.encode_header("HTTP/1.1 200 OK", http_fields)
    warc_fields = {
        "WARC-Type": "revisit" if original_key else "response",
        "WARC-Record-ID": _make_record_id(page["key"]),
        "WARC-Date": captured_at,
        "WARC-Target-URI": quote(page["url"] or "about:blank", safe=string.punctuation),
        "WARC-Payload-Digest": f"sha256:{hashlib.sha256(payload).hexdigest()}",
        "WARC-Profile": _REVISIT_PROFILE if original_key else None,
        "WARC-Refers-To": _make_record_id(original_key) if original_key else None,
        "Page-ID": page["key"]["id"],
        "Content-Type": "application/http; msgtype=response",
    }
    body = memoryview(b"" if original_key else payload)
    chunks = (
        body[start : start + CHUNK_BYTES] for start in range(0, len(body), CHUNK_BYTES)
    )
    warc_format.write_record(
        stream, warc_fields, len(http_header) + len(body), chain([http_header], chunks)
    )


def _write_partition(
    location: str, captured_at: str, archive_bytes: int, batches: Batches
) -> Iterator[Columns]:
    fs, root = resolve_file_system(location)
    pages = chain.from_iterable(
        zip(batch.drop_columns("html").to_pylist(), batch["html"]) for batch in batches
    )
    for first_page in pages:
        file_name = f"{uuid.uuid4().hex}.warc.gz"
        record_count = 0
        with fs.open_output_stream(
            f"{root}/{file_name}", compression=None, buffer_size=_BUFFER_BYTES
        ) as stream:
            for page, html in chain([first_page], pages):
                _write_page(stream, page, html.as_buffer(), captured_at)
                record_count += 1
                if stream.tell() >= archive_bytes:
                    break
        yield [file_name], [record_count]


def _find_revisits(
    pages: DataFrame, min_revisit_bytes: int, scratch: ScratchSpace
) -> DataFrame:
    """Return the ``key`` of each page with a duplicate payload, and the original page's key as ``first``."""
    eligible_pages = pages.filter(F.octet_length("html") >= min_revisit_bytes)
    digests = scratch.keep(
        eligible_pages.select("key", F.unhex(F.sha2("html", 256)).alias("digest"))
    )
    payloads = digests.groupBy("digest").agg(
        F.min("key").alias("first"), F.count("*").alias("pages")
    )
    duplicates = lookup_join(
        digests,
        scratch.keep(payloads.filter("pages > 1")),
        ["digest"],
        spread_by=["key"],
    )
    return scratch.keep(
        duplicates.filter("key != first").select("key", "first").distinct()
    )


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 100,
    captured_at: datetime | None = None,
    archive_bytes: int = ARCHIVE_BYTES,
) -> None:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html`` to a new folder shared by all executors.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest ``page_id`` (nulls
    first) is stored as a response record and the rest as revisit records. A null ``html`` becomes an empty
    payload and a null ``url`` becomes ``about:blank``. Duplicate rows are written as identical records.
    Other columns are ignored.

    The manifest is written last and lists only archives from successful tasks, so orphaned files from a
    lost executor are never read. Empty input produces an empty manifest.
    """
    spark = pages.sparkSession
    capture_time = (captured_at or datetime.now(timezone.utc)).astimezone(timezone.utc)
    files = FileStore(spark, folder)
    files.make_folder(".")
    pages = pages.select(
        row_key("page_id", "url", "html"),
        F.col("url").cast("string"),
        F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("html"),
    )
    with ScratchSpace(spark) as scratch:
        records = apply_row_changes(
            pages.withColumn("original", F.when(F.lit(False), F.col("key"))),
            F.col("key"),
            _find_revisits(pages, min_revisit_bytes, scratch),
            lambda matched: matched.withColumn(
                "row", F.col("row").withField("original", F.col("first"))
            ),
        )
        write_fn = partial(
            _write_partition,
            files.qualified("."),
            f"{capture_time:%Y-%m-%dT%H:%M:%SZ}",
            archive_bytes,
        )
        map_partitions(records, write_fn, "name string, records bigint").write.parquet(
            files.location(MANIFEST)
        )


def _list_archives(spark: SparkSession, folder: str) -> DataFrame:
    files = FileStore(spark, folder)
    if files.exists(MANIFEST):
        manifest = spark.read.parquet(files.location(MANIFEST))
        return manifest.select(
            F.concat_ws("/", F.lit(files.qualified(".")), "name").alias("path")
        )
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    return reader.load(folder).select("path")


def _read_archive(location: str, chunk_bytes: int) -> Iterator[tuple]:
    fs, path = resolve_file_system(location)
    with io.BufferedReader(
        fs.open_input_stream(path, compression=None), _BUFFER_BYTES
    ) as file_stream:
        stream = (
            gzip.GzipFile(fileobj=file_stream) if path.endswith(".gz") else file_stream
        )
        try:
            for fields, chunk in warc_format.read_chunks(stream, chunk_bytes):
                yield location, *map(fields.get, _HEADER_FIELDS.values()), *chunk
        except (warc_format.ArchiveError, EOFError, gzip.BadGzipFile) as error:
            raise warc_format.ArchiveError(f"{location}: {error}") from error


def _read_partition(chunk_bytes: int, batches: Batches) -> Iterator[Columns]:
    rows, buffered_bytes = [], 0
    for location in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
        for row in _read_archive(location, chunk_bytes):
            rows.append(row)
            buffered_bytes += len(row[-1]) + _ROW_BYTES
            if buffered_bytes >= _BUFFER_BYTES:
                yield rows_to_columns(rows)
                rows, buffered_bytes = [], 0
    yield rows_to_columns(rows)


def read_chunk_table(
    spark: SparkSession, folder: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read a folder's WARC payloads as one row per chunk of ``chunk_bytes``. An empty payload yields one row.

    Reads the archives listed in the manifest or, if there is none, all ``.warc`` and ``.warc.gz`` files
    under the folder. A corrupt archive fails the job with an error that names the file.

    Returns:
        ``archive``; the record's ``record_id``, ``record_type``, ``url``, ``captured_at``, ``refers_to``,
        ``stated_digest`` and ``page_id``, null if missing; and the chunk's ``chunk_no``,
        ``is_last``, ``bytes_so_far``, ``digest_so_far`` (hexadecimal SHA-256) and ``data``.
    """
    archives = _list_archives(spark, folder)
    schema = (
        ", ".join(f"{name} string" for name in ("archive", *_HEADER_FIELDS))
        + f", {_CHUNK_SCHEMA}"
    )
    repartitioned = archives.repartitionByRange(max(1, archives.count()), "path")
    chunks = map_partitions(
        repartitioned, partial(_read_partition, chunk_bytes), schema
    )
    column_types = {"captured_at": "timestamp", "page_id": "bigint"}
    return chunks.withColumns(
        {name: F.col(name).try_cast(dtype) for name, dtype in column_types.items()}
    )


def summarise_records(chunks: DataFrame) -> DataFrame:
    """Return one row per record in a chunk table, with the payload size and digest computed on read.

    A revisit inherits both from the record it references, or gets nulls if that record is not in the table.

    Returns:
        ``record_id``, ``record_type``, ``page_id``, ``url``, ``payload_bytes``, ``payload_digest``,
        ``original_page_id`` (revisits only) and ``is_intact`` (null unless the header has a hexadecimal SHA-256).
    """
    with ScratchSpace(chunks.sparkSession) as scratch:
        records = scratch.keep(chunks.filter("is_last").drop("data", "archive"))
        is_revisit = F.col("record_type").eqNullSafe("revisit")
        payload_metadata = F.struct("bytes_so_far", "digest_so_far", "page_id")
        originals = records.filter(~is_revisit).withColumn("payload", payload_metadata)
        payloads = originals.groupBy(F.col("record_id").alias("refers_to")).agg(
            F.min("payload").alias("payload")
        )
        revisits = lookup_join(
            records.filter(is_revisit),
            payloads,
            ["refers_to"],
            spread_by=["record_id"],
            how="left",
        )
        expected_digest = F.regexp_substr(
            F.lower("stated_digest"), F.lit("(?<=^sha256:)[0-9a-f]{64}$")
        )
        summary = originals.unionByName(revisits).select(
            *("record_id", "record_type", "page_id", "url"),
            F.col("payload.bytes_so_far").alias("payload_bytes"),
            F.col("payload.digest_so_far").alias("payload_digest"),
            F.when(is_revisit, F.col("payload.page_id")).alias("original_page_id"),
            (expected_digest == F.col("payload.digest_so_far")).alias("is_intact"),
        )
        return materialize(summary)
