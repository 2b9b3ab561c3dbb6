"""Extract byte ranges from documents at a cost that depends only on the requested ranges.

Spark copies the whole value to take a substring, which is prohibitively expensive when a million
rows each need a few lines of one very long text. Texts are therefore split into pages of several
sizes with 50% overlap. Each range is joined to a single page that contains it, and unreferenced
pages are filtered out before the shuffle.
"""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    inline,
    least,
    length,
    lit,
    sequence,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from ordertide.llm.bloom import build_bloom_filter
from ordertide.llm.spans import transform_utf8_bytes

# Pages start at each multiple of the stride and span two strides, so any range of up to one stride
# fits in a single page.
STRIDES = (1 << 15, 1 << 19, 1 << 23, 1 << 27, 1 << 31)

_PAGE_KEY_COLUMNS = ["page_of", "page_stride", "page_start"]


def with_excerpts(
    rows: DataFrame, docs: DataFrame, **excerpt_specs: tuple[str, str, str]
) -> DataFrame:
    """Add a column of UTF-8 bytes to the materialized `rows` for each entry in `excerpt_specs`.

    Each spec names three columns: the `doc_id`, the start byte and the exclusive end byte.
    Ids in `docs` must be unique. A row is dropped if any of the three is null, or if its text is
    missing, null or empty.
    """
    result = rows
    for name, columns in excerpt_specs.items():
        doc_id, start, end = map(col, columns)
        stride = coalesce(*(when(end - start <= size, size) for size in STRIDES))
        page_key = _page_key(doc_id, stride, start - start % stride)
        is_referenced = build_bloom_filter(rows, xxhash64(*page_key)).might_hold(
            xxhash64(*_PAGE_KEY_COLUMNS)
        )
        result = (
            result.select("*", *page_key)
            .join(_split_into_pages(docs).filter(is_referenced), _PAGE_KEY_COLUMNS)
            .withColumn(
                name, substring("page", start - col("page_start") + 1, end - start)
            )
            .drop("page", *_PAGE_KEY_COLUMNS)
        )
    return result


def _page_key(doc_id: Column, stride: Column, start: Column) -> list[Column]:
    parts = zip((doc_id, stride, start), _PAGE_KEY_COLUMNS, strict=True)
    return [part.cast("long").alias(name) for part, name in parts]


def _split_into_pages(docs: DataFrame) -> DataFrame:
    """Split texts into pages, using a stride only if the text exceeds the next smaller stride."""

    def build_pages(text_bytes: Column, stride: int) -> Column:
        def build_page(start: Column) -> Column:
            page_bytes = substring(
                text_bytes, start + 1, least(lit(2 * stride), length(text_bytes))
            )
            return struct(
                *_page_key(col("doc_id"), lit(stride), start), page_bytes.alias("page")
            )

        return transform(
            sequence(lit(0), length(text_bytes) - 1, lit(stride)), build_page
        )

    def build_all_pages(text_bytes: Column) -> Column:
        pages_per_stride = (
            when(
                length(text_bytes) > prev_stride, build_pages(text_bytes, stride)
            ).otherwise(array())
            for prev_stride, stride in pairwise((0, *STRIDES))
        )
        return concat(*pages_per_stride)

    return docs.select(inline(transform_utf8_bytes(col("text"), build_all_pages)))
