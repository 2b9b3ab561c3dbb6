"""Junk and toxicity classification based on document text alone.

For each defect, Spark counts words and word prefixes in a bounded sample to find marker terms. A
logistic regression then scores each text on its marker density and, for junk, on style features.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc, expr, struct, zeroifnull

from ordertide.llm.arrays import (
    distinct_per_row,
    to_list_array,
    mix64,
    from_binary_array,
    sum_per_row,
)
from ordertide.llm.batches import Columns, annotate_documents, map_text_blocks
from ordertide.llm.documents import sample_training_documents
from ordertide.llm.words import Words
from ordertide.session import materialize, scratch_scope

# Upper limits on the number of labelled training documents and on the markers per defect.
TRAINING_DOCUMENTS = 20_000
MAX_MARKERS = 50_000

# The SQL predicate on the label columns that defines each defect.
DEFECT_CONDITIONS = {"junk": "quality = 0", "toxic": "toxic <> 0"}

# Assumed share of a marker's documents that have the defect, and the prior that a term is a marker.
_MARKER_PURITY, _MARKER_PRIOR = 0.99, 1e-3

# Terms whose log-odds of being a marker do not exceed this cutoff get zero strength.
_MIN_LOG_ODDS = -2.0

_PREFIX_BYTES, _PHRASE_WORDS = (5, 7), 3
_BYTE_CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".,;:",
    b"!?",
    b"#$%&*+<=>@\\^_`{|}~",
    b"\n",
)
_RIDGE, _NEWTON_STEPS = 1.0, 25


class DefectModel(NamedTuple):
    """Marker `terms`, their `strengths`, and the regression `weights` (intercept last)."""

    terms: np.ndarray
    strengths: np.ndarray
    weights: np.ndarray


def train_text_classifier(
    docs: DataFrame, labels: DataFrame, max_documents: int = TRAINING_DOCUMENTS
) -> dict[str, DefectModel]:
    """Train one model per defect on the `docs` found in `labels` (`doc_id`, `quality`, `toxic`).

    A null label is ignored for that defect, and conflicting labels resolve to the defect being
    present. A defect with no positive examples gets a probability near 0 for every text.
    """
    doc_labels = labels.join(docs.select("doc_id"), "doc_id", "semi").groupBy("doc_id")
    with scratch_scope():
        doc_labels = materialize(
            doc_labels.agg(
                *(
                    expr(f"max({DEFECT_CONDITIONS[x]}) AS {x}")
                    for x in DEFECT_CONDITIONS
                )
            )
        )
        base_rates = doc_labels.agg(
            *(zeroifnull(avg(col(x).cast("int"))) for x in DEFECT_CONDITIONS)
        ).first()
        classes = doc_labels.select("doc_id", struct(*DEFECT_CONDITIONS).alias("label"))
        sample = materialize(
            _deduplicate_sample(sample_training_documents(docs, classes, max_documents))
        )
        count_columns = [
            f"{prefix}_{defect}"
            for defect in DEFECT_CONDITIONS
            for prefix in ("with", "without")
        ]
        schema = ", ".join(f"{name} long" for name in ("term", *count_columns))
        counts = map_text_blocks(sample, _count_terms, schema).groupBy("term")
        counts = materialize(
            counts.agg(*(F.sum(name).alias(name) for name in count_columns))
        )
        return {
            defect: _fit_defect_model(defect, sample, counts, base_rate)
            for defect, base_rate in zip(DEFECT_CONDITIONS, base_rates, strict=True)
        }


def classify_texts(docs: DataFrame, models: dict[str, DefectModel]) -> DataFrame:
    """Add the probabilities `p_junk` and `p_toxic` to `docs`. A text without words is junk."""
    broadcast_models = docs.sparkSession.sparkContext.broadcast(
        {x: tuple(models[x]) for x in DEFECT_CONDITIONS}
    )

    def classify(texts: pa.Array) -> Columns:
        words, probabilities = Words.of(texts), {}
        terms = _hash_terms(words)
        for defect, (markers, strengths, weights) in broadcast_models.value.items():
            features = _extract_features(
                defect, texts, words, _score_words(terms, markers, strengths)
            )
            probabilities[f"p_{defect}"] = _sigmoid(
                features @ weights[:-1] + weights[-1]
            )
        probabilities["p_junk"][words.counts == 0] = 1
        return probabilities

    return annotate_documents(
        docs, classify, ", ".join(f"p_{defect} double" for defect in DEFECT_CONDITIONS)
    )


def _deduplicate_sample(sample: DataFrame) -> DataFrame:
    """Keep one text per label and min-hash, so near-duplicates don't turn rare words into markers."""

    def compute_min_hash(texts: pa.Array) -> Columns:
        shingles, bounds = Words.of(texts).shingles(_PHRASE_WORDS)
        shingles_per_text = np.split(shingles.view(np.int64), bounds[1:-1])
        return {
            "min_hash": [hashes.min(initial=2**63 - 1) for hashes in shingles_per_text]
        }

    grouped = annotate_documents(sample, compute_min_hash, "min_hash long").groupBy(
        "label", "min_hash"
    )
    return grouped.agg(F.min("text").alias("text")).select("label.*", "text")


def _hash_terms(words: Words) -> np.ndarray:
    """Return one row of word hashes, followed by one row of hashes per prefix length."""
    return np.array(
        [
            words.hashes(),
            *(mix64(words.prefixes(size)) + size for size in _PREFIX_BYTES),
        ]
    )


def _count_terms(block: pa.RecordBatch) -> Columns:
    """Count each term's document frequency in the block, with and without each defect."""
    words = Words.of(block["text"])
    terms = _hash_terms(words)
    doc_terms, bounds = distinct_per_row(terms.T.ravel(), words.bounds * len(terms))
    vocabulary, term_idx = np.unique(doc_terms, return_inverse=True)
    counts = {"term": vocabulary.view(np.int64)}
    for defect in DEFECT_CONDITIONS:
        for prefix, doc_mask in (
            ("with", block[defect]),
            ("without", pc.invert(block[defect])),
        ):
            term_mask = np.repeat(
                doc_mask.fill_null(False).to_numpy(False), np.diff(bounds)
            )
            counts[f"{prefix}_{defect}"] = np.bincount(
                term_idx[term_mask], minlength=len(vocabulary)
            )
    return counts


def _fit_defect_model(
    defect: str, sample: DataFrame, counts: DataFrame, base_rate: float
) -> DefectModel:
    """Select the markers and fit the regression for one defect.

    `base_rate` is the defect's prevalence across all labels, which the balanced `sample` overstates.
    """
    positives = col(f"with_{defect}")
    negatives = col(f"without_{defect}")
    positive_rate = (
        counts.agg((F.sum(positives) + 1) / (F.sum(positives + negatives) + 2)).first()[
            0
        ]
        or 0.5
    )
    pos_weight = np.log(_MARKER_PURITY / positive_rate)
    neg_weight = np.log((1 - _MARKER_PURITY) / (1 - positive_rate))
    log_odds = (
        positives * float(pos_weight)
        + negatives * float(neg_weight)
        + float(_logit(_MARKER_PRIOR))
    )
    top_terms = (
        counts.filter(log_odds - float(neg_weight) > _MIN_LOG_ODDS)
        .select("term", log_odds.alias("log_odds"))
        .orderBy(desc("log_odds"), "term")
        .limit(MAX_MARKERS)
        .toArrow()
    )
    markers = top_terms["term"].to_numpy().view(np.uint64)
    marker_log_odds = top_terms["log_odds"].to_numpy()

    def build_examples(block: pa.RecordBatch) -> Columns:
        """Build examples with leave-one-out marker strengths, so each text is scored as if unseen."""
        words = Words.of(block["text"])
        has_defect = block[defect].to_numpy(False)
        terms = _hash_terms(words)
        leave_one_out_scores = (
            _score_words(
                terms, markers, _compute_marker_strengths(marker_log_odds - weight)
            )
            for weight in (pos_weight, neg_weight)
        )
        strengths = np.where(np.repeat(has_defect, words.counts), *leave_one_out_scores)
        rows = np.column_stack(
            (has_defect, _extract_features(defect, block["text"], words, strengths))
        )
        return {
            "example": to_list_array(
                rows.ravel(), np.arange(len(rows) + 1) * rows.shape[1]
            )
        }

    examples = map_text_blocks(
        sample.dropna(subset=defect), build_examples, "example array<double>"
    )
    values = pc.list_flatten(examples.toArrow()["example"]).to_numpy()
    values = values.reshape(-1, 1 + _feature_count(defect))
    weights = _fit_logistic_regression(
        values[:, 1:], values[:, 0], np.clip(base_rate, 1e-6, 1 - 1e-6)
    )
    return DefectModel(markers, _compute_marker_strengths(marker_log_odds), weights)


def _compute_marker_strengths(log_odds: np.ndarray) -> np.ndarray:
    return _sigmoid(log_odds) * (log_odds > _MIN_LOG_ODDS)


def _score_words(
    terms: np.ndarray, markers: np.ndarray, strengths: np.ndarray
) -> np.ndarray:
    """Return the highest marker probability among each word's terms."""
    marker_idx = pc.index_in(terms.ravel(), pa.array(markers)).fill_null(-1).to_numpy()
    return np.append(strengths, 0)[marker_idx].reshape(terms.shape).max(axis=0)


def _extract_features(
    defect: str, texts: pa.Array, words: Words, strengths: np.ndarray
) -> np.ndarray:
    """Return each text's marker density, saturating at two scales, plus style features for junk."""
    total = sum_per_row(strengths, words.bounds)
    densities = (total / (total + words.counts / scale + 2) for scale in (50, 1000))
    return np.column_stack(
        (
            *densities,
            *(_extract_style_features(texts, words) if defect == "junk" else ()),
        )
    )


def _extract_style_features(texts: pa.Array, words: Words) -> list[np.ndarray]:
    """Return byte class ratios, word and phrase repetition ratios, and log mean word length.

    No feature grows with text length, and all are smoothed because short texts make them noisy.
    """
    data, bounds = from_binary_array(texts)
    raw = data.tobytes()
    smoothed_bytes = np.diff(bounds) + 15
    smoothed_words = words.counts + 10

    def count_occurrences(byte_class: bytes) -> np.ndarray:
        matches = np.frombuffer(
            raw.translate(bytes(byte in byte_class for byte in range(256))), bool
        )
        return np.diff(np.searchsorted(np.flatnonzero(matches), bounds))

    hashes, (phrases, phrase_bounds) = words.hashes(), words.shingles(_PHRASE_WORDS)
    repeats_previous = hashes == np.roll(hashes, 1)
    repeats_previous[words.bounds[:-1][words.counts > 0]] = False
    return [
        *(
            count_occurrences(byte_class) / smoothed_bytes
            for byte_class in _BYTE_CLASSES
        ),
        sum_per_row(repeats_previous, words.bounds) / smoothed_words,
        np.diff(phrase_bounds - distinct_per_row(phrases, phrase_bounds)[1])
        / smoothed_words,
        np.log(
            (sum_per_row(words.ends - words.starts, words.bounds) + 50) / smoothed_words
        ),
    ]


def _feature_count(defect: str) -> int:
    texts = pa.array([""])
    return _extract_features(defect, texts, Words.of(texts), np.zeros(0)).size


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, base_rate: float
) -> np.ndarray:
    """Fit L2-regularized weights by Newton's method and correct the intercept for `base_rate`."""
    if len(np.unique(labels)) < 2:
        return np.append(np.zeros(features.shape[1]), _logit(base_rate))
    mean = features.mean(axis=0)
    scale = features.std(axis=0) + 0.01
    design_matrix = np.column_stack(((features - mean) / scale, np.ones(len(labels))))
    weights = np.zeros(design_matrix.shape[1])
    ridge = _RIDGE * np.eye(design_matrix.shape[1])
    for _ in range(_NEWTON_STEPS):
        predictions = _sigmoid(design_matrix @ weights)
        hessian = (
            design_matrix.T * (predictions * (1 - predictions))
        ) @ design_matrix + ridge
        weights += np.linalg.solve(
            hessian, design_matrix.T @ (labels - predictions) - _RIDGE * weights
        )
    coefficients = weights[:-1] / scale
    return np.append(
        coefficients,
        weights[-1] - coefficients @ mean + _logit(base_rate) - _logit(labels.mean()),
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _logit(probability: float) -> float:
    return np.log(probability / (1 - probability))
