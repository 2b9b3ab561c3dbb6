"""Read and write WARC archives as a table of payload chunks.

A payload is represented as rows of (`record_id`, `chunk_number`, `data`). The writer streams those
rows to a file, and the reader streams them back with a running digest, so neither buffers a whole
record. Tasks access the files through Arrow: a shared mount, HDFS, S3 or GCS.
"""

import io
import re
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import chain, count, groupby
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    greatest,
    isnull,
    length,
    lit,
    posexplode,
    regexp_replace,
    sequence,
    sha1,
    sha2,
    substring,
    transform,
    unhex,
    when,
)

from ordertide.llm.batches import BLOCK_BYTES, Columns, map_batches, split_text_blocks
from ordertide.llm.spans import transform_utf8_bytes
from ordertide.llm.warc_format import HEADER_COLUMNS, read_records, write_record
from ordertide.operators.combine import lookup_join
from ordertide.session import materialize, scratch_scope
from ordertide.sources.folders import Folder

CHUNK_BYTES = 64 << 10

# Each archive is read by a single task, so roll over to a new file after this many compressed bytes.
ARCHIVE_BYTES = 128 << 20

_CHUNK_SCHEMA = (
    f"{', '.join(f'{column} string' for column in HEADER_COLUMNS)}, chunk_number long,"
    " is_last boolean, bytes_so_far long, digest_so_far string, data binary"
)
_ROW_OVERHEAD_BYTES = 256


def write_archives(
    pages: DataFrame,
    path: str,
    captured_at: datetime | None = None,
    chunk_bytes: int = CHUNK_BYTES,
    archive_bytes: int = ARCHIVE_BYTES,
) -> int:
    """Write a record per row of `pages` into the empty folder `path`; return the number of files.

    `pages` has `page_id`, `url` and `html`; other columns are ignored. The payload is the UTF-8
    encoded HTML, with null treated as empty. Among identical payloads, the page with the largest id
    is written as a response and the others as revisits of it. Null ids sort lowest, and duplicate
    rows produce duplicate records. A null URL is written as `about:blank`. Empty input produces no
    files.
    """
    folder = Folder(pages.sparkSession, path).absolute()
    if folder.children():
        raise FileExistsError(f"{path} is not empty")
    folder.create()
    location = folder.path
    date = (
        f"{(captured_at or datetime.now()).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    )
    with scratch_scope():
        return map_batches(
            _split_into_chunks(_build_records(pages), chunk_bytes),
            lambda batches: _write_partition(batches, location, date, archive_bytes),
            "archive string",
        ).count()


def read_chunks(
    spark: SparkSession, path: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read the `.warc` and `.warc.gz` files in a folder into a chunk table.

    Each row has its record's `record_id`, `record_type`, `page_id`, `url`, `refers_to` and
    `declared_digest`, with nulls for missing header fields. `bytes_so_far` and `digest_so_far`
    (base32 SHA-1) are cumulative through the end of `data`, so they cover the full payload where
    `is_last` is true. An empty payload has one empty chunk. A corrupt file fails the job.
    """
    files = spark.read.load(
        path, "binaryFile", pathGlobFilter="*.{warc,warc.gz}"
    ).select("path")
    chunks = map_batches(
        files, lambda batches: _read_files(batches, chunk_bytes), _CHUNK_SCHEMA
    )
    return chunks.withColumn("page_id", col("page_id").try_cast("long"))


def list_captures(chunks: DataFrame) -> DataFrame:
    """Return one row per response or revisit in a chunk table, with its payload size and digest.

    A revisit inherits both from the referenced response, and `refers_to` holds that response's page
    id. All three are null if the response is missing from `chunks`.
    """
    records = materialize(chunks.filter("is_last").drop("data"))
    payload_exprs = ["bytes_so_far AS payload_bytes", "digest_so_far AS payload_digest"]
    responses = records.filter("record_type = 'response'")
    originals = responses.selectExpr(
        "record_id AS original", *payload_exprs, "page_id AS refers_to"
    )
    revisits = records.filter("record_type = 'revisit'").withColumnRenamed(
        "refers_to", "original"
    )
    resolved_revisits = lookup_join(
        revisits, originals.dropDuplicates(["original"]), "original", "left"
    )
    response_captures = responses.selectExpr(
        "page_id", *payload_exprs, "record_type", "NULL AS refers_to", "url"
    )
    return response_captures.union(resolved_revisits.select(response_captures.columns))


def _build_records(pages: DataFrame) -> DataFrame:
    """Assign each page a record id and, for revisits, the record id of the referenced response."""
    payload = coalesce("html", lit("")).cast("binary")
    # Deduplicate payloads by SHA-256, because SHA-1 is vulnerable to collision attacks.
    records = pages.select(
        "page_id", "url", payload.alias("payload"), sha2(payload, 256).alias("content")
    )
    content_hashes = materialize(records.select("page_id", "content"))
    max_page_ids = content_hashes.groupBy("content").agg(
        F.max("page_id").alias("newest")
    )
    revisits = (
        lookup_join(content_hashes, max_page_ids, "content")
        .filter("page_id IS DISTINCT FROM newest")
        .select(
            _record_id("page_id").alias("record_id"),
            _record_id("newest").alias("refers_to"),
        )
        .distinct()
    )
    records_with_ids = records.withColumn("record_id", _record_id("page_id"))
    # Sort deterministically so that a retried task writes the same files as the attempt it replaces.
    joined = records_with_ids.join(materialize(revisits), "record_id", "left")
    return joined.sortWithinPartitions("page_id", "record_id", "url")


def _record_id(page_id_column: str) -> Column:
    """Derive a version 8 UUID from the page id and content hash, so it is stable across retries."""
    hex_digest = sha2(concat_ws(":", "content", page_id_column), 256)
    return regexp_replace(
        hex_digest, "(.{8})(.{4})(.{3})(.{3})(.{12}).*", "<urn:uuid:$1-$2-8$3-a$4-$5>"
    )


def _split_into_chunks(records: DataFrame, chunk_bytes: int) -> DataFrame:
    """Explode each record into contiguous, ordered chunk rows. A revisit gets one empty chunk."""

    def split_payload(raw: Column) -> Column:
        starts = sequence(lit(1), greatest(length(raw), lit(1)), lit(chunk_bytes))
        return transform(starts, lambda start: substring(raw, start, lit(chunk_bytes)))

    payload_chunks = transform_utf8_bytes(col("payload"), split_payload)
    chunked_records = records.select(
        "record_id",
        "page_id",
        "url",
        "refers_to",
        length("payload").alias("payload_bytes"),
        unhex(sha1("payload")).alias("sha1"),
        when(isnull("refers_to"), payload_chunks)
        .otherwise(array(lit(b"")))
        .alias("pieces"),
    )
    chunk = posexplode("pieces").alias("chunk_number", "data")
    return chunked_records.select("*", chunk).drop("pieces")


def _write_partition(
    batches: Iterator[pa.RecordBatch], location: str, date: str, archive_bytes: int
) -> Iterator[Columns]:
    """Write each of a partition's archives to a temporary path and rename it when complete.

    A retry overwrites the files of a failed attempt.
    """
    task, (fs, folder) = TaskContext.get(), _file_system(location)
    records = _group_chunks_by_record(batches)
    for file_number, first_record in enumerate(records):
        name = f"part-{task.partitionId():05d}-{file_number:03d}.warc.gz"
        temp_path = f"{folder}/_{name}.{task.taskAttemptId()}"
        with fs.open_output_stream(temp_path, None, buffer_size=BLOCK_BYTES) as file:
            for first_row, chunks in chain([first_record], records):
                write_record(file, first_row, chunks, date)
                if file.tell() >= archive_bytes:
                    break
        fs.move(temp_path, f"{folder}/{name}")
        yield {"archive": [name]}


def _group_chunks_by_record(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[dict, Iterator[bytes]]]:
    """Yield each record's first row and a lazy iterator over the data of all its chunks."""
    blocks = (
        batch[block] for batch in batches for block in split_text_blocks(batch["data"])
    )
    rows = chain.from_iterable(block.to_pylist() for block in blocks)
    row_counter = count()
    for _, record_rows in groupby(
        rows, key=lambda row: next(row_counter) - row["chunk_number"]
    ):
        first_row = next(record_rows)
        yield first_row, (row["data"] for row in chain([first_row], record_rows))


def _read_files(
    batches: Iterator[pa.RecordBatch], chunk_bytes: int
) -> Iterator[Columns]:
    for location in (path for batch in batches for path in batch["path"].to_pylist()):
        fs, path = _file_system(location)
        with io.BufferedReader(fs.open_input_stream(path), BLOCK_BYTES) as file:
            rows, buffered_bytes = [], 0
            for row in read_records(file, chunk_bytes):
                rows.append(row)
                buffered_bytes += len(row["data"]) + _ROW_OVERHEAD_BYTES
                if buffered_bytes >= BLOCK_BYTES:
                    yield pa.RecordBatch.from_pylist(rows)
                    rows, buffered_bytes = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist(rows)


def _file_system(location: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style path to an Arrow file system and path."""
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", location), "/:@"))
