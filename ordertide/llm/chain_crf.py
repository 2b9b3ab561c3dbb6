"""A linear-chain conditional random field that labels words with their language.

See Lafferty, McCallum and Pereira, "Conditional Random Fields" (2001).
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from ordertide.llm.arrays import (
    bounds_of,
    find_in_sorted,
    mix64,
    ranges,
    get_row_indices,
    run_bounds,
    sum_per_row,
)
from ordertide.llm.words import Words

# Features are hashed into this many weights per language.
NUM_FEATURES = 1 << 17

# Number of most frequent words in each language's lexicon.
LEXICON_WORDS = 300

_AFFIX_BYTES, _GRAM_BYTES = (2, 3, 4), 3

# Training steps, chains per step, words per chain, and mean snippet length in words.
_STEPS = 200
_CHAINS = 48
_CHAIN_WORDS = 32
_SNIPPET_WORDS = 12
_LEARNING_RATE, _TRANSITION_RATE = 0.1, 0.5


class ChainCRF(NamedTuple):
    """A CRF model. `listings` holds the language-set feature of each word in the sorted `lexicon`."""

    weights: np.ndarray
    transitions: np.ndarray
    lexicon: np.ndarray
    listings: np.ndarray

    def marginals(self, words: Words, lengths: np.ndarray) -> np.ndarray:
        """Return the marginal label probabilities of each word, for chains of the given lengths."""
        encoded = words.strings().dictionary_encode()
        features, bounds = self.features(encoded.dictionary)
        emissions = np.add.reduceat(self.weights.take(features, axis=0), bounds[:-1])
        word_emissions = emissions.take(encoded.indices.to_numpy(), axis=0)
        return forward_backward(word_emissions, self.transitions, lengths)[0]

    def features(self, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the word, lexicon, affix and n-gram feature indices, and their per-word bounds."""
        words = Words.of(vocabulary)
        hashes, (ngrams, ngram_bounds) = words.hashes(), words.grams(_GRAM_BYTES)
        lexicon_features = np.append(self.listings, np.uint64(0))[
            find_in_sorted(self.lexicon, hashes)
        ]
        affixes = [
            get_affixes(size)
            for get_affixes in (words.prefixes, words.suffixes)
            for size in _AFFIX_BYTES
        ]
        fixed = np.column_stack([hashes, lexicon_features, *affixes])
        fixed = mix64(fixed) + np.arange(1, fixed.shape[1] + 1, dtype=np.uint64)
        combined = np.insert(
            mix64(ngrams), np.repeat(ngram_bounds[:-1], fixed.shape[1]), fixed.ravel()
        )
        bounds = ngram_bounds + fixed.shape[1] * np.arange(len(ngram_bounds))
        return (mix64(combined) % NUM_FEATURES).view(np.int64), bounds


def forward_backward(
    emissions: np.ndarray, transitions: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute per-word marginals and expected transition counts for a batch of chains.

    Words are ordered by position in the chain, longest chain first, so that one matrix product
    advances all chains by a word.
    """
    starts = bounds_of(lengths)[np.argsort(-lengths, kind="stable")]
    num_active = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    step_bounds = bounds_of(num_active)
    word_indices = starts[ranges(0, num_active)] + get_row_indices(step_bounds)
    scores = np.ascontiguousarray(emissions.take(word_indices, axis=0).T)
    potentials = np.exp(scores - scores.max(axis=0))
    transition_potentials = np.exp(transitions)
    step_slices = [
        (
            slice(step_bounds[t - 1], step_bounds[t - 1] + num_active[t]),
            slice(step_bounds[t], step_bounds[t + 1]),
        )
        for t in range(1, len(num_active))
    ]
    forward = potentials / potentials.sum(axis=0)
    backward = np.ones_like(potentials)
    for prev, curr in step_slices:
        forward[:, curr] *= transition_potentials.T @ forward[:, prev]
        forward[:, curr] /= forward[:, curr].sum(axis=0)
    expected = np.zeros_like(transition_potentials)
    for prev, curr in reversed(step_slices):
        weighted_backward = potentials[:, curr] * backward[:, curr]
        message = transition_potentials @ weighted_backward
        norm = (forward[:, prev] * message).sum(axis=0)
        backward[:, prev] = message / norm
        expected += forward[:, prev] @ (weighted_backward / norm).T
    marginals = np.empty_like(emissions)
    marginals[word_indices] = (forward * backward).T
    return marginals, expected * transition_potentials


def fit(words: Words, text_labels: np.ndarray, num_labels: int) -> ChainCRF:
    """Maximise the conditional likelihood with AdaGrad. At least one text must have words.

    Only whole texts are labelled, so code-switched chains are built by joining random snippets.
    """
    word_labels = np.repeat(text_labels, words.counts)
    encoded = words.strings().dictionary_encode()
    weights, transitions = (
        np.zeros((num_rows, num_labels), np.float32)
        for num_rows in (NUM_FEATURES, num_labels)
    )
    crf = ChainCRF(
        weights, transitions, *_build_lexicon(words.hashes(), word_labels, num_labels)
    )
    (features, bounds), vocab_ids = (
        crf.features(encoded.dictionary),
        encoded.indices.to_numpy(),
    )
    weight_grad_sq = np.full_like(weights, 0.01)
    transition_grad_sq = np.ones_like(transitions)
    rng = np.random.default_rng(0)
    lengths = np.full(_CHAINS, _CHAIN_WORDS)
    for _ in range(_STEPS):
        sample = _sample_training_chains(words, rng)
        targets = np.eye(num_labels, dtype=np.float32)[word_labels[sample]]
        batch_ids = vocab_ids[sample]
        counts = bounds[batch_ids + 1] - bounds[batch_ids]
        batch_features = features[ranges(bounds[batch_ids], counts)]
        word_bounds = bounds_of(counts)
        emissions = np.add.reduceat(weights[batch_features], word_bounds[:-1])
        marginals, expected = forward_backward(emissions, transitions, lengths)

        order = np.argsort(batch_features)
        run_starts = run_bounds(batch_features[order])[:-1]
        feature_ids = batch_features[order[run_starts]]
        gradient = np.add.reduceat(
            (targets - marginals)[get_row_indices(word_bounds)[order]], run_starts
        )
        weight_grad_sq[feature_ids] += gradient**2
        weights[feature_ids] += (
            _LEARNING_RATE * gradient / np.sqrt(weight_grad_sq[feature_ids])
        )

        chains = targets.reshape(_CHAINS, _CHAIN_WORDS, num_labels)
        gradient = np.einsum("cti,ctj->ij", chains[:, :-1], chains[:, 1:]) - expected
        transition_grad_sq += gradient**2
        transitions += _TRANSITION_RATE * gradient / np.sqrt(transition_grad_sq)
    return crf


def _build_lexicon(
    hashes: np.ndarray, word_labels: np.ndarray, num_labels: int
) -> tuple[np.ndarray, ...]:
    """Return the frequent words of all languages, each with a hash of its set of languages."""
    top_words = []
    for label in range(num_labels):
        distinct, counts = np.unique(hashes[word_labels == label], return_counts=True)
        top_words.append(distinct[np.argsort(-counts, kind="stable")[:LEXICON_WORDS]])
    label_hashes = np.repeat(
        mix64(np.arange(1, num_labels + 1, dtype=np.uint64)), list(map(len, top_words))
    )
    word_hashes = np.concatenate(top_words)
    order = np.argsort(word_hashes)
    bounds = run_bounds(word_hashes[order])
    return word_hashes[order[bounds[:-1]]], sum_per_row(label_hashes[order], bounds)


def _sample_training_chains(words: Words, rng: np.random.Generator) -> np.ndarray:
    """Sample word indices for one training step by concatenating snippets from random texts."""
    num_words = _CHAINS * _CHAIN_WORDS
    text_indices = rng.choice(np.flatnonzero(words.counts), num_words)
    starts = rng.integers(words.bounds[text_indices], words.bounds[text_indices + 1])
    sizes = rng.geometric(1 / _SNIPPET_WORDS, num_words)
    return ranges(starts, np.minimum(sizes, words.bounds[text_indices + 1] - starts))[
        :num_words
    ]
