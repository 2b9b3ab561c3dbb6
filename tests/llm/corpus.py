"""Synthetic test documents and pure Python reference implementations of shared operator logic."""

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_dataframe

DOCS_SCHEMA = "doc_id bigint, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t",
    "?!",
    "a",
    "7",
    "ÄÖ ü x \U0001f600",
    "a\x00b",
    "x" * 70_000,
]

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "bucket count digest item_ids key label length n_words node offset rank row score shard size"
    " slice source_id spans tie tile odd.name"
).split()


def words_of(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def generate_text(seed: object, num_words: int) -> str:
    """Generate random text from a vocabulary large enough that different seeds share no passage."""
    rng = random.Random(str(seed))
    return " ".join(f"w{rng.randrange(50_000)}" for _ in range(num_words))


def replace_words(text: str, positions: Iterable[int], seed: object = 0) -> str:
    """Return `text` with the words at `positions` replaced."""
    words = text.split()
    for position in positions:
        words[position] = f"new{seed}x{position}"
    return " ".join(words)


def create_docs_df(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    """Create a DataFrame of documents, using each text's index as its doc_id."""
    return make_dataframe(spark, enumerate(texts), DOCS_SCHEMA).coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("mine") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def collect_by_doc_id(df: DataFrame) -> dict:
    rows = df.collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: row for row in rows}
