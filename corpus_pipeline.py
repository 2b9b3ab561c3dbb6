"""Pipeline that turns raw documents into packed training sequences.

Each stage is a function of (spark, docs, sf_dir) applied to the full output of the previous stage.
Stage outputs are checkpointed to Parquet, so losing an executor recomputes only part of one stage.
`sf_dir` is the directory containing the `documents`, `labels` and `benchmark` tables.
"""

import sys

from pyspark.sql import DataFrame, SparkSession

from ordertide.llm.cli import write_result
from ordertide.llm.decontamination import drop_contaminated
from ordertide.llm.exact_dedup import drop_exact_copies
from ordertide.llm.jaccard_join import drop_near_duplicates
from ordertide.llm.packing import pack_documents
from ordertide.llm.quality import drop_low_quality
from ordertide.llm.queries import read_table
from ordertide.session import scratch_scope, work_folder


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality, toxic and zero-word documents, with `source` as host and `lang` as path."""
    labels = read_table(spark, sf_dir, "labels")
    return drop_low_quality(docs, labels, host="source", path="lang")


def dedup_exactly(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring whitespace, keeping the longest, then the smallest id."""
    return drop_exact_copies(docs)


def dedup_nearly(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster. Rows with a null id are dropped."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps the benchmark."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token `ids`, checksum and assigned sequence."""
    return pack_documents(docs)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("exact_dedup", dedup_exactly),
    ("ngram_jaccard_join", dedup_nearly),
    ("benchmark_decontamination", decontaminate),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`. Empty input produces empty output."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        output = work_folder(spark, name)
        with scratch_scope():
            result = stage(spark, docs, sf_dir)
            output.write_until_exit(result)
        docs = output.read(result.schema)
    return docs


if __name__ == "__main__":
    write_result(run, sys.argv[1:])
