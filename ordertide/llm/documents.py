"""Helpers for operators that reference documents by id."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit, max_by, pmod, struct, xxhash64

from ordertide.operators.ordered import top_per_group

MAX_CLASSES = 512


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Drop rows with a null `doc_id` and keep one row per id, choosing the maximum `text`.

    Checks the ids for duplicates first to avoid shuffling the text when they are already unique.
    """
    docs = docs.filter("doc_id IS NOT NULL")
    if docs.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return docs
    max_text_row = max_by(struct("*"), struct("text")).alias("row")
    return docs.groupBy("doc_id").agg(max_text_row).select("row.*")


def sample_training_documents(
    docs: DataFrame, labels: DataFrame, limit: int
) -> DataFrame:
    """Return distinct (`label`, `text`) rows from a stratified sample of at most `limit` documents.

    `labels` has `doc_id` and `label`, and each label gets an equal quota. Sampling uses a hash of
    the id, so it is independent of partitioning and shuffles only ids. Nulls are excluded.
    """
    labels = labels.filter("doc_id IS NOT NULL AND label IS NOT NULL")
    label_counts = labels.groupBy("label").count()
    num_classes = label_counts.count()
    if num_classes > min(limit, MAX_CLASSES):
        raise ValueError(f"cannot learn {num_classes} different labels")
    per_class_limit = limit // max(num_classes, 1)
    sample_key = pmod(xxhash64("doc_id"), lit(2**53)) / 2**53
    candidates = labels.join(broadcast(label_counts), "label").filter(
        sample_key * col("count") < 2 * per_class_limit
    )
    sampled = top_per_group(
        candidates.distinct(), "label", [sample_key], per_class_limit, "rank"
    )
    texts = docs.select("doc_id", "text").filter("text IS NOT NULL")
    return texts.join(broadcast(sampled), "doc_id").select("label", "text").distinct()
