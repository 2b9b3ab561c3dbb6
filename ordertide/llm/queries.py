"""Queries that run each operator on full tables with production settings, given (spark, folder).

The folder contains `documents.parquet` (doc_id, text, lang, source), `benchmark.parquet` (item_id,
text), `labels.parquet` (doc_id, quality, toxic) and `pages.parquet` (page_id, url, html).
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    crc32,
    sha2,
    size,
    sort_array,
    zeroifnull,
)

from ordertide.llm.decontamination import find_contamination
from ordertide.llm.exact_dedup import mark_exact_copies
from ordertide.llm.jaccard_join import jaccard_join
from ordertide.llm.language_id import identify_languages, train_language_model
from ordertide.llm.licenses import scan_licenses
from ordertide.llm.packing import pack_documents
from ordertide.llm.quality import score_quality
from ordertide.llm.sharding import assign_shards, text_size
from ordertide.llm.substring_dedup import remove_repeated_passages
from ordertide.llm.warc import list_captures, read_chunks, write_archives
from ordertide.session import configure, work_folder

NUM_SHARDS = 16


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a corpus table. Also applies the library's configuration to the session."""
    return configure(spark).read.parquet(f"{folder}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams and summarize the matched items."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's cluster and link count at a 5-gram Jaccard threshold of 0.8."""
    return jaccard_join(read_table(spark, folder, "documents")).classes()


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability of being neither junk nor toxic, and a `keep` flag.

    These documents have no URL, so `source` is used as the host and `lang` as the path.
    """
    docs, labels = (read_table(spark, folder, name) for name in ("documents", "labels"))
    return score_quality(docs, labels, host="source", path="lang")


def warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC files, read them back, and return each payload's size and digest."""
    archive_dir = work_folder(spark, "archives").path
    write_archives(read_table(spark, folder, "pages"), archive_dir)
    return list_captures(read_chunks(spark, archive_dir)).drop("url")


def minimax_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to 16 shards balanced by byte size, keeping identical texts together."""
    doc_stats = read_table(spark, folder, "documents").select(
        "doc_id",
        text_size().alias("size"),
        zeroifnull(crc32("text")).alias("text_crc32"),
        sha2("text", 256).alias("text_sha256"),
    )
    sharded = assign_shards(doc_stats, col("text_sha256"), col("size"), NUM_SHARDS)
    # Shards are balanced by bytes, with no guarantee of stable assignments when a shard is added.
    strategy = "'bytes' AS law"
    resized_shard = "int(NULL) AS grown_shard"
    return sharded.selectExpr(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", resized_shard
    )


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model trained without the 20% `held_out` split."""
    held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    docs = read_table(spark, folder, "documents").withColumn("held_out", held_out)
    model = train_language_model(docs.filter("NOT held_out"))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def sequence_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 1024-token training sequences and return each piece's placement."""
    return pack_documents(read_table(spark, folder, "documents"), keep_ids=False)


def exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the canonical copy among its exact duplicates, ignoring whitespace."""
    return mark_exact_copies(read_table(spark, folder, "documents"))


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages of 50 or more words that have a near-duplicate in an earlier document."""
    cleaned = remove_repeated_passages(read_table(spark, folder, "documents"))
    return cleaned.select(
        "doc_id", "removed_words", "source_ids", "removed_spans", "text"
    )


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Report where each document mentions the four base licenses, and all licenses detected."""
    scanned = scan_licenses(read_table(spark, folder, "documents"))
    return scanned.withColumn(
        "base", F.filter("findings", lambda finding: finding.is_base)
    ).select(
        "doc_id",
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.start_word").alias("first_word"),
        array_max("base.start_word").alias("last_word"),
        array_join(sort_array(array_distinct("base.label")), ",").alias("base_labels"),
        array_join("labels", ",").alias("labels"),
        "score",
    )


ALL = (
    benchmark_contamination,
    near_duplicate_classes,
    quality_scores,
    warc_round_trip,
    minimax_shards,
    language_id,
    sequence_packing,
    exact_dedup,
    substring_dedup,
    license_scan,
)
