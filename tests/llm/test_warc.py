"""WARC round trips and chunked reads. All pages and corrupt archives are synthetic."""

import gzip
import hashlib
import io
import tracemalloc

import pytest

from tests.llm.corpora import create_pages_df, generate_text
from tests.support import to_sorted_tuples
from tillstar.llm import warc_format
from tillstar.llm.warc import read_chunk_table, summarise_records, write_archives

PAYLOAD_WITH_WARC_HEADER = "é" * 40 + "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"


def test_edge_case_pages_round_trip_as_responses_and_revisits(
    spark, no_shortcuts, tmp_path
):
    payloads = [
        None,
        "",
        "x" * 99,
        "x" * 99,
        "é" * 50,
        "é" * 50,
        PAYLOAD_WITH_WARC_HEADER,
        PAYLOAD_WITH_WARC_HEADER,
        PAYLOAD_WITH_WARC_HEADER,
    ]
    rows = [
        (page_id, f"https://a.example/é {page_id}\r\nWARC-Type: forged", html)
        for page_id, html in enumerate(payloads)
    ]
    rows += [rows[6], rows[7], (None, None, "no id")]
    write_archives(
        create_pages_df(spark, rows), str(tmp_path / "a b"), archive_bytes=600
    )
    records_df = summarise_records(read_chunk_table(spark, str(tmp_path / "a b")))

    def make_expected_row(page_id, _, html) -> tuple:
        payload = (html or "").encode()
        original_id = {5: 4, 7: 6, 8: 6}.get(page_id)
        return (
            page_id,
            "revisit" if original_id else "response",
            len(payload),
            hashlib.sha256(payload).hexdigest(),
            original_id,
            True,
        )

    actual_df = records_df.select(
        "page_id",
        "record_type",
        "payload_bytes",
        "payload_digest",
        "original_page_id",
        "is_intact",
    )
    assert to_sorted_tuples(actual_df) == sorted(
        make_expected_row(*row) for row in rows[:-1]
    ) + [make_expected_row(*rows[-1])]
    assert (
        records_df.filter("page_id = 0").first().url
        == "https://a.example/%C3%A9%200%0D%0AWARC-Type:%20forged"
    )
    archives = [
        gzip.decompress(path.read_bytes())
        for path in (tmp_path / "a b").glob("*.warc.gz")
    ]
    assert len(archives) > 4 and b"".join(archives).count(("é" * 50).encode()) == 1


def test_large_payload_is_chunked_with_running_digests(spark, tmp_path):
    html = generate_text(1, 300_000, "east")
    write_archives(
        create_pages_df(spark, [(1, "https://a.example/", html)]), str(tmp_path)
    )
    (tmp_path / "left-by-a-lost-task.warc.gz").write_bytes(b"\x1f\x8b")
    chunks = (
        read_chunk_table(spark, str(tmp_path), 500_001).orderBy("chunk_no").collect()
    )
    reassembled = b""
    for index, chunk in enumerate(chunks):
        reassembled += chunk.data
        assert (chunk.chunk_no, chunk.bytes_so_far, chunk.is_last) == (
            index,
            len(reassembled),
            index == len(chunks) - 1,
        )
        assert (
            chunk.digest_so_far == hashlib.sha256(reassembled).hexdigest()
            and len(chunk.data) <= 500_001
        )
    assert reassembled == html.encode() and len(
        {chunk.record_id for chunk in chunks}
    ) == 1 < len(chunks)


def test_records_are_streamed_with_bounded_memory():
    archive, part = io.BytesIO(), bytes(2**16)
    tracemalloc.start()
    warc_format.write_record(
        archive, {"WARC-Type": "resource"}, 2**26, (part for _ in range(2**10))
    )
    archive.seek(0)
    total_bytes = sum(
        len(chunk.data)
        for _, chunk in warc_format.read_chunks(gzip.GzipFile(fileobj=archive), 2**16)
    )
    peak_memory = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert total_bytes == 2**26 and peak_memory < 2**22


THIRD_PARTY_WARC = (
    b"WARC/1.0\r\nwarc-type: warcinfo\r\nWARC-Record-ID:\r\n <urn:x:1>\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
    b"WARC/1.0\r\nWARC-Type: revisit\r\nWARC-Refers-To: <urn:x:9>\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
    b"WARC/1.0\r\nWARC-Type: response\r\nWARC-Payload-Digest: sha256:"
    + b"0" * 64
    + b"\r\n"
    b"Content-Type: application/http\r\nContent-Length: 23\r\n\r\nHTTP/1.0 200 OK\r\n\r\nbody\r\n\r\n"
)


def test_third_party_archives_are_read_and_validated(spark, tmp_path):
    (tmp_path / "crawl 1.warc").write_bytes(THIRD_PARTY_WARC)
    records_df = summarise_records(read_chunk_table(spark, str(tmp_path))).select(
        "record_type", "payload_bytes", "is_intact"
    )
    assert to_sorted_tuples(records_df) == [
        ("response", 4, False),
        ("revisit", None, None),
        ("warcinfo", 2, None),
    ]


@pytest.mark.parametrize(
    "name, content",
    [
        ("cut.warc", THIRD_PARTY_WARC[:-6]),
        ("cut.warc.gz", gzip.compress(THIRD_PARTY_WARC)[:-20]),
    ],
)
def test_truncated_archive_error_includes_file_name(spark, tmp_path, name, content):
    (tmp_path / name).write_bytes(content)
    with pytest.raises(Exception, match=name):
        read_chunk_table(spark, str(tmp_path)).collect()


def test_empty_input_returns_no_records(spark, tmp_path):
    write_archives(create_pages_df(spark, []), str(tmp_path))
    assert summarise_records(read_chunk_table(spark, str(tmp_path))).isEmpty()
