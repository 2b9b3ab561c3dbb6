"""Text spans and column expressions for merging and removing them."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_prepend,
    array_size,
    ceil,
    coalesce,
    concat,
    get,
    length,
    lit,
    log2,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

# Word and UTF-8 byte offsets are zero-based, with exclusive ends.
SPAN_FIELDS = ("start_word", "end_word", "start_byte", "end_byte")
SPAN_TYPE = f"struct<{', '.join(f'{field}: int' for field in SPAN_FIELDS)}>"


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans and return them as a sorted array."""
    # With starts and ends sorted independently, a gap is any end that precedes the next start.
    starts, ends = (
        sort_array(transform(spans, lambda span: _span_boundary(span, side)))
        for side in ("start", "end")
    )
    null_padding = array(lit(None))
    pairs = zip_with(
        concat(null_padding, ends),
        concat(starts, null_padding),
        lambda end, start: struct(end.alias("end"), start.alias("start")),
    )
    gaps = F.filter(
        pairs, lambda pair: coalesce(pair.end.word < pair.start.word, lit(True))
    )
    return zip_with(
        array_compact(gaps.start),
        array_compact(gaps.end),
        lambda start, end: struct(start.word, end.word, start.byte, end.byte).cast(
            SPAN_TYPE
        ),
    )


def count_span_words(spans: Column) -> Column:
    """Count the words in `spans`, which must not overlap."""
    zero = lit(0).cast("long")
    return aggregate(
        spans, zero, lambda total, span: total + span.end_word - span.start_word
    )


def find_last_span_before(spans: Column, word: Column) -> Column:
    """Binary search merged `spans` for the last one starting before `word`, or return null."""

    def search_step(index: Column, exponent: Column) -> Column:
        next_index = index + F.pow(2, exponent).cast("int")
        return when(get(spans, next_index).start_word < word, next_index).otherwise(
            index
        )

    exponents = sequence(ceil(log2(array_size(spans))), lit(0))
    return get(spans, aggregate(exponents, lit(-1), search_step))


def transform_utf8_bytes(text: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to the UTF-8 bytes of `text`, sharing one copy across all references."""
    return transform(array(text.cast("binary")), func)[0]


def remove_spans(text: Column, spans: Column) -> Column:
    """Remove merged `spans` from `text`, leaving the rest unchanged. Nulls are preserved."""

    def extract_remaining_segments(text_bytes: Column) -> Column:
        return zip_with(
            array_prepend(spans.end_byte, 0),
            array_append(spans.start_byte, length(text_bytes)),
            lambda start, end: substring(text_bytes, start + 1, end - start).cast(
                "string"
            ),
        )

    return when(
        size(spans) > 0,
        array_join(transform_utf8_bytes(text, extract_remaining_segments), ""),
    ).otherwise(text)


def _span_boundary(span: Column, side: str) -> Column:
    return struct(
        span[f"{side}_word"].alias("word"), span[f"{side}_byte"].alias("byte")
    )
