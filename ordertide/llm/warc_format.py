"""Read and write WARC 1.1 records on byte streams, one payload chunk at a time."""

import hashlib
import zlib
from base64 import b32encode
from collections.abc import Iterable, Iterator, Mapping
from typing import BinaryIO
from urllib.parse import quote

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Maps chunk table columns to the WARC header fields they are read from.
HEADER_COLUMNS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "page_id": "page-id",
    "url": "warc-target-uri",
    "refers_to": "warc-refers-to",
    "declared_digest": "warc-payload-digest",
}

_RECORD_END = b"\r\n\r\n"
_MAX_HEADER_BYTES = 16 << 20
_GZIP_LEVEL, _GZIP_FORMAT = 3, 31
_URL_PUNCTUATION = "%/:?#[]@!$&'()*+,;="


def write_record(
    file: BinaryIO, record: Mapping, chunks: Iterable[bytes], date: str
) -> None:
    """Write a record as one gzip member. A response's `chunks` must match its `sha1` digest."""
    compressor = zlib.compressobj(_GZIP_LEVEL, wbits=_GZIP_FORMAT)
    digest = hashlib.sha1()
    file.write(compressor.compress(_build_record_headers(record, date)))
    for chunk in chunks:
        digest.update(chunk)
        file.write(compressor.compress(chunk))
    if record["refers_to"] is None and digest.digest() != record["sha1"]:
        raise ValueError(
            f"the chunks of {record['record_id']} are not whole and in order"
        )
    file.write(compressor.compress(_RECORD_END) + compressor.flush())


def read_records(file: BinaryIO, chunk_bytes: int) -> Iterator[dict]:
    """Yield chunk table rows from an uncompressed stream, at least one per record."""
    while version := file.readline(_MAX_HEADER_BYTES):
        if not version.startswith(b"WARC/"):
            raise ValueError(f"expected a WARC record, found {version[:40]!r}")
        fields, _ = _read_header(file, _MAX_HEADER_BYTES)
        if not fields.get("content-length", "").isdecimal():
            raise ValueError("a WARC record lacks its length")
        record = {column: fields.get(field) for column, field in HEADER_COLUMNS.items()}
        length = int(fields["content-length"])
        if fields.get("content-type", "").startswith("application/http"):
            length -= _read_header(file, min(length, _MAX_HEADER_BYTES))[1]
        digest = hashlib.sha1()
        for chunk_number, start in enumerate(range(0, max(length, 1), chunk_bytes)):
            end = min(start + chunk_bytes, length)
            data = file.read(end - start)
            if len(data) < end - start or (
                end == length and file.read(4) != _RECORD_END
            ):
                raise ValueError(f"the record {record['record_id']} is cut short")
            digest.update(data)
            yield record | {
                "chunk_number": chunk_number,
                "is_last": end == length,
                "bytes_so_far": end,
                "digest_so_far": b32encode(digest.digest()).decode(),
                "data": data,
            }


def _build_record_headers(record: Mapping, date: str) -> bytes:
    """Build a record's WARC and HTTP headers. A revisit record contains only these headers."""
    payload_bytes = record["payload_bytes"]
    is_revisit = record["refers_to"] is not None
    http_header = _encode_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": payload_bytes},
    )
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": record["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": quote(record["url"] or "about:blank", _URL_PUNCTUATION),
        "WARC-Payload-Digest": f"sha1:{b32encode(record['sha1']).decode()}",
        "WARC-Profile": REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": record["refers_to"],
        "Page-ID": record["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http_header) + (0 if is_revisit else payload_bytes),
    }
    return _encode_header("WARC/1.1", fields) + http_header


def _encode_header(first_line: str, fields: Mapping[str, object]) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([first_line, *lines, "", ""]).encode()


def _read_header(file: BinaryIO, max_bytes: int) -> tuple[dict[str, str], int]:
    """Read up to a blank line; return the fields by lowercase name and the number of bytes read."""
    fields, bytes_read = {}, 0
    while line := file.readline(max_bytes - bytes_read):
        bytes_read += len(line)
        if line in (b"\r\n", b"\n"):
            break
        name, _, value = line.decode(errors="replace").partition(":")
        fields[name.lower()] = value.strip()
    return fields, bytes_read
