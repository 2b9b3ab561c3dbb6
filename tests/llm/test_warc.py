import gzip
import io
import tracemalloc
from base64 import b32encode
from datetime import datetime, timezone
from hashlib import sha1

import pytest

from ordertide.llm.warc import list_captures, read_chunks, write_archives
from ordertide.llm.warc_format import read_records, write_record
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support import to_multiset, make_dataframe

PAGES_SCHEMA = "page_id bigint, url string, html string"

# Synthetic pages. Page 2 attempts WARC header injection through both its body and its URL.
ROWS = [
    (1, "http://a.example/", "<p>é\U0001f600</p>"),
    (
        2,
        "http://b.example/ä x\r\nPage-ID: 9",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n",
    ),
    (3, None, None),
    (4, "http://a.example/empty", ""),
    (5, "http://a.example/long", generate_text("page", 200_000)),
    (6, "http://a.example/exact", "x" * 2000),
    *[(7, "http://a.example/twice", "repeated")] * 2,
    (None, "http://a.example/no-id", "repeated"),
    *((n, f"http://hot.example/{n}", "hot") for n in range(10, 200)),
]


def payload_digest(payload: bytes) -> str:
    return b32encode(sha1(payload).digest()).decode()


@pytest.fixture(scope="module")
def archives(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("warc") / "my archives"
    pages_df = with_conflicting_columns(
        make_dataframe(spark, ROWS, PAGES_SCHEMA)
    ).coalesce(2)
    capture_time = datetime(2025, 7, 1, 12, tzinfo=timezone.utc)
    file_count = write_archives(
        pages_df, str(archive_dir), capture_time, chunk_bytes=1000, archive_bytes=20_000
    )
    assert file_count == len(list(archive_dir.iterdir())) > 2
    return archive_dir


def test_round_trip_preserves_payloads_and_resolves_revisits(spark, archives):
    expected = []
    for page_id, _, html in ROWS:
        latest_id = max(
            other_id or 0
            for other_id, _, other_html in ROWS
            if (other_html or "") == (html or "")
        )
        type_and_reference = (
            ("response", None) if page_id == latest_id else ("revisit", latest_id)
        )
        payload = (html or "").encode()
        expected.append(
            (page_id, len(payload), payload_digest(payload), *type_and_reference)
        )
    assert to_multiset(
        list_captures(read_chunks(spark, str(archives))).drop("url")
    ) == to_multiset(expected)


def test_chunks_reassemble_payload_with_running_digest(spark, archives):
    chunks = (
        read_chunks(spark, str(archives), chunk_bytes=50_000)
        .filter("page_id = 5")
        .collect()
    )
    payload = b""
    for index, chunk in enumerate(sorted(chunks, key=lambda chunk: chunk.chunk_number)):
        payload += chunk.data
        assert (chunk.chunk_number, chunk.is_last) == (index, index == len(chunks) - 1)
        assert (chunk.bytes_so_far, chunk.digest_so_far) == (
            len(payload),
            payload_digest(payload),
        )
    assert payload.decode() == ROWS[4][2]
    assert chunk.declared_digest == f"sha1:{chunk.digest_so_far}"


def test_archives_are_standard_gzipped_warc(archives):
    content = b"".join(
        gzip.decompress(file.read_bytes()) for file in sorted(archives.iterdir())
    )
    assert content.startswith(b"WARC/1.1\r\nWARC-Type: ")
    assert content.count(b"\r\nWARC-Date: 2025-07-01T12:00:00Z\r\n") == len(ROWS)
    assert content.count(b"\r\n\r\nhot\r\n\r\n") == 1
    assert (
        b"WARC-Target-URI: http://b.example/%C3%A4%20x%0D%0APage-ID:%209\r\n" in content
    )


def test_existing_archives_are_not_overwritten(spark, archives):
    with pytest.raises(FileExistsError):
        write_archives(make_dataframe(spark, ROWS[:1], PAGES_SCHEMA), str(archives))


def test_empty_input_writes_no_files(spark, tmp_path):
    assert (
        write_archives(make_dataframe(spark, [], PAGES_SCHEMA), str(tmp_path / "none"))
        == 0
    )
    assert list_captures(read_chunks(spark, str(tmp_path / "none"))).collect() == []


def test_large_record_is_streamed_with_bounded_memory(tmp_path):
    chunks = [bytes(1 << 16)] * 1000
    path = tmp_path / "large.warc.gz"
    record = {"record_id": "<urn:a>", "page_id": 1, "url": None, "refers_to": None}
    record |= {"payload_bytes": 1000 << 16, "sha1": sha1(b"".join(chunks)).digest()}
    tracemalloc.start()
    with path.open("wb") as file:
        write_record(file, record, chunks, "2025-07-01T12:00:00Z")
    with gzip.open(path) as file:
        (last_chunk,) = (row for row in read_records(file, 1 << 16) if row["is_last"])
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert last_chunk["bytes_so_far"] == 1000 << 16 and peak_bytes < 2 << 20
    with pytest.raises(ValueError, match="not whole and in order"):
        write_record(io.BytesIO(), record, chunks[:2], "2025-07-01T12:00:00Z")


def test_reads_third_party_records_and_raises_on_corruption():
    # A synthetic record and deliberately corrupted copies of it.
    record = (
        b"WARC/1.0\r\nwarc-type: resource\r\ncontent-length: 5\r\n\r\nhello\r\n\r\n"
    )
    (row,) = read_records(io.BytesIO(record), 100)
    assert (row["record_type"], row["page_id"], row["data"]) == (
        "resource",
        None,
        b"hello",
    )
    for corrupt_record in (
        record[:-6],
        record[1:],
        record.replace(b": 5", b": 4"),
        record[:20],
    ):
        with pytest.raises(ValueError):
            list(read_records(io.BytesIO(corrupt_record), 100))
