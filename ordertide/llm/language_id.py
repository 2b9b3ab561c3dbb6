"""Word-level language identification that segments mixed-language text.

A conditional random field is fitted on a bounded sample and broadcast. Each word is then labelled
with the forward-backward algorithm, without a shuffle, and the word-level probabilities are
aggregated to predict the document's language.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, length, lit, pmod, substring, xxhash64

from ordertide.llm.arrays import (
    to_list_array,
    ranges,
    get_row_indices,
    run_bounds,
    to_struct_array,
    sum_per_row,
)
from ordertide.llm.batches import BLOCK_BYTES, Columns, annotate_documents
from ordertide.llm.chain_crf import ChainCRF, fit
from ordertide.llm.documents import sample_training_documents
from ordertide.llm.words import Words

UNDETERMINED = "und"

# Maximum number of training documents, and maximum length of the excerpt taken from each.
TRAINING_DOCUMENTS = 2_000
EXCERPT_CHARACTERS = 2_000

# Longer texts are split into multiple chains to limit the forward-backward steps per block.
CHAIN_WORDS = 128

_LETTER_PATTERN = r"\p{L}"
_LANGUAGE_SPAN_TYPE = "struct<start_word: int, end_word: int, lang: string>"


class LanguageModel(NamedTuple):
    """Language identification model in which `crf` label i corresponds to `languages[i]`."""

    languages: list[str]
    crf: ChainCRF


def train_language_model(
    docs: DataFrame,
    max_documents: int = TRAINING_DOCUMENTS,
    excerpt_characters: int = EXCERPT_CHARACTERS,
) -> LanguageModel:
    """Train a model on a sample of `docs` stratified by `lang`, with an equal quota per language.

    Rows with nulls or no letters are ignored. If no rows remain, the model predicts only `und`.
    Each excerpt's start offset is derived from a hash of the text.
    """
    sample = sample_training_documents(
        docs, docs.selectExpr("doc_id", "lang AS label"), max_documents
    )
    num_offsets = greatest(length("text") - excerpt_characters + 1, lit(1))
    start = pmod(xxhash64("text"), num_offsets).cast("int") + 1
    excerpts = sample.withColumn(
        "text", substring("text", start, lit(excerpt_characters))
    )
    excerpts = excerpts.filter(col("text").rlike(_LETTER_PATTERN))
    rows = excerpts.selectExpr("label", "binary(text)").collect()
    labels, texts = zip(
        *sorted(rows) or [(UNDETERMINED, UNDETERMINED.encode())], strict=True
    )
    languages, label_ids = np.unique(labels, return_inverse=True)
    crf = fit(Words.of(pa.array(texts, pa.binary())), label_ids, len(languages))
    return LanguageModel(languages.tolist(), crf)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Annotate `docs` with `lang_pred`, its `score` and word-level `language_spans`.

    The score is the expected fraction of words in the predicted language; ties are broken
    alphabetically. Text that is null or has no letters gets `und`, score 0 and no spans. Only
    `text` is read, and existing columns with the output names are overwritten.
    """
    broadcast_crf = docs.sparkSession.sparkContext.broadcast(tuple(model.crf))
    languages = model.languages
    return annotate_documents(
        docs,
        lambda texts: _predict_languages(
            texts, languages, ChainCRF(*broadcast_crf.value)
        ),
        f"lang_pred string, score double, language_spans array<{_LANGUAGE_SPAN_TYPE}>",
        block_bytes=min(BLOCK_BYTES, 8 * BLOCK_BYTES // len(languages)),
    )


def _predict_languages(texts: pa.Array, languages: list[str], crf: ChainCRF) -> Columns:
    words = Words.of(texts)
    label_names = pa.array([*languages, UNDETERMINED])
    text_idx = get_row_indices(words.bounds)
    word_positions = ranges(0, words.counts)
    marginals = crf.marginals(
        words, np.diff(run_bounds(text_idx, word_positions // CHAIN_WORDS))
    )
    expected_counts = np.array(
        [sum_per_row(probs.astype(np.float64), words.bounds) for probs in marginals.T]
    )
    has_letter = (
        pc.match_substring_regex(texts, _LETTER_PATTERN)
        .fill_null(False)
        .to_numpy(False)
    )
    is_identifiable = has_letter & (languages != [UNDETERMINED])

    labels = marginals.argmax(axis=1)
    runs = run_bounds(text_idx, labels)
    first_word, last_word = (
        endpoints[is_identifiable[text_idx[runs[:-1]]]]
        for endpoints in (runs[:-1], runs[1:] - 1)
    )
    lang = label_names.take(labels[first_word])
    spans = to_struct_array(
        start_word=word_positions[first_word],
        end_word=word_positions[last_word] + 1,
        lang=lang,
    )
    return {
        "lang_pred": label_names.take(
            np.where(is_identifiable, expected_counts.argmax(axis=0), len(languages))
        ),
        "score": is_identifiable
        * np.minimum(expected_counts.max(axis=0) / np.maximum(words.counts, 1), 1),
        "language_spans": to_list_array(
            spans, np.searchsorted(first_word, words.bounds)
        ),
    }
