"""Exact deduplication using two-pass Bloom filtering.

The first pass builds a filter of hashes that may occur more than once. The second shuffles only the
rows that match the filter and compares them by SHA-256; all other rows skip the shuffle.

Texts are duplicates if they are identical after removing ASCII whitespace; null is treated as empty.
The text with the most code points is kept, with ties broken by smallest `doc_id` (nulls last).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    isnull,
    length,
    lit,
    lower,
    min_by,
    replace,
    sha2,
    struct,
    unhex,
    xxhash64,
    zeroifnull,
)

from ordertide.llm.bloom import build_duplicate_key_filter
from ordertide.operators.combine import lookup_join
from ordertide.session import materialize

WHITE_SPACE = " \t\n\v\f\r"


def mark_exact_copies(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for each row of `docs`.

    `keep_id` is the document retained for the duplicate group, and `kept` is true if it equals the
    row's `doc_id`. Two identical rows therefore both count in `group_size` and may both be `kept`.
    Other columns are ignored, and empty input gives an empty result.
    """
    hashed = materialize(
        docs.select(
            "doc_id", _dedup_sort_key().alias("rank"), _text_digest().alias("digest")
        )
    )
    is_candidate = _might_be_duplicate(hashed, col("digest"))
    unique_docs = hashed.filter(~is_candidate).withColumns(
        {"keep_id": col("doc_id"), "group_size": lit(1)}
    )
    candidates = hashed.filter(is_candidate)
    groups = candidates.groupBy("digest").agg(
        F.min("rank").doc_id.alias("keep_id"), count("*").alias("group_size")
    )
    return unique_docs.unionByName(lookup_join(candidates, groups, "digest")).select(
        "doc_id",
        "keep_id",
        "group_size",
        expr("doc_id <=> keep_id").alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """Keep one row of `docs` per distinct text, preserving all columns regardless of their names.

    Identical rows collapse to one, as do all null, empty or blank texts. Partial aggregation limits
    skew: a heavily duplicated text is shuffled only once per task.
    """
    is_candidate = _might_be_duplicate(docs, _text_digest())
    deduplicated = (
        docs.filter(is_candidate)
        .select(
            _text_digest().alias("digest"),
            _dedup_sort_key().alias("rank"),
            struct("*").alias("row"),
        )
        .groupBy("digest")
        .agg(min_by("row", "rank").alias("row"))
    )
    return docs.filter(~is_candidate).union(deduplicated.select("row.*"))


def _might_be_duplicate(df: DataFrame, digest: Column) -> Column:
    key = xxhash64(digest)
    duplicate_filter = build_duplicate_key_filter(
        df.select(key), lambda batch: batch[0].to_numpy(), df.count()
    )
    return duplicate_filter.might_hold(key)


def _text_digest() -> Column:
    # `replace` operates on bytes, which is several times faster than a regular expression.
    text = coalesce("text", lit(""))
    for character in WHITE_SPACE:
        text = replace(text, lit(character))
    return unhex(sha2(text, 256))


def _dedup_sort_key() -> Column:
    return struct(
        (-zeroifnull(length("text"))).alias("shortness"),
        isnull("doc_id").alias("unnamed"),
        "doc_id",
    )
