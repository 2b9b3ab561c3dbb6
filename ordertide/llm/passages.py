"""Matching criteria and output schema for repeated passages."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from ordertide.llm import arrays, spans
from ordertide.llm.batches import Columns
from ordertide.llm.words import Words

PASSAGE_SCHEMA = (
    f"doc_id long, source_id long, span {spans.SPAN_TYPE}, similarity double"
)


@dataclass(frozen=True)
class PassageMatchConfig:
    """Criteria for a repeated passage, including how many hash functions must agree on it.

    With the defaults, candidate recall is 99.8% at the minimum passage length and similarity.
    """

    min_words: int = 50
    shingle_words: int = 5
    threshold: float = 0.8
    hashes: int = 6
    votes: int = 2

    @property
    def width(self) -> int:
        """The number of shingles in a minimum-length passage."""
        return self.min_words - self.shingle_words + 1


def build_passage_spans(
    excerpts: pa.RecordBatch,
    words: Words,
    row: np.ndarray,
    start: np.ndarray,
    end: np.ndarray,
) -> Columns:
    """Build `doc_id` and `span` columns, offset by each excerpt's `first` word and `start_byte`."""
    offsets = {
        "word": excerpts["first"].to_numpy(),
        "byte": excerpts["start_byte"].to_numpy(),
    }
    span = words.spans(row, start, end)
    return {
        "doc_id": excerpts["doc_id"].take(row),
        "span": arrays.to_struct_array(
            **{x: span[x] + offsets[x.rpartition("_")[2]][row] for x in span}
        ),
    }
