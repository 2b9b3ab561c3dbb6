"""License detection using a generalized suffix automaton over the template words.

Each text is streamed through the automaton once, yielding the longest template substring that ends
at each word. Long matches that are consecutive in both the text and the template are chained, so a
notice is still detected if a copyright holder is inserted or a clause is reworded. No shuffle is
required.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import pairwise, takewhile
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, sort_array

from ordertide.llm.batches import Columns, annotate_documents
from ordertide.llm.license_templates import BASE_NAMES, COMMON_TEMPLATES, Template
from ordertide.llm.suffix_automaton import SuffixAutomaton
from ordertide.llm.words import Words

# Minimum match length and maximum gap, in words, for chaining matches.
MIN_MATCH_WORDS = 4
MAX_GAP_WORDS = 12

# Minimum fraction of a notice that a chain must cover to be reported.
MIN_COVERAGE = 0.6

_FINDING_TYPE = "struct<start_word: long, end_word: long, label: string, coverage: double, is_base: boolean>"
_UNKNOWN_WORD = -1


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = COMMON_TEMPLATES
) -> DataFrame:
    """Scan `docs` for base license names and `templates`, adding `findings`, `labels` and `score`.

    Each finding has `start_word`, `end_word` (exclusive), `label`, template `coverage` and an
    `is_base` flag. Overlapping notices resolve to the best match, with ties broken by template
    order. `labels` is distinct and sorted. `score` is the highest coverage of any template, even if
    below `MIN_COVERAGE`. Null or empty text has `n_words` 0 and score 0. Results depend only on
    each row's text. Existing columns with the same names as the output columns are overwritten.
    """
    scanner = _LicenseScanner([*BASE_NAMES, *templates])
    annotated = annotate_documents(
        docs,
        scanner.scan,
        f"n_words long, findings array<{_FINDING_TYPE}>, score double",
    )
    return annotated.withColumn("labels", sort_array(array_distinct("findings.label")))


class _MatchChain(NamedTuple):
    """Chained matches spanning words `start` to `end` and covering `covered` template words."""

    start: int
    end: int
    template: int
    template_end: int
    covered: int


class _LicenseScanner:
    def __init__(self, templates: Sequence[Template]):
        words = Words.of(pa.array([template.text for template in templates]))
        if not words.counts.all():
            raise ValueError("a template has no words")
        encoded = words.strings().dictionary_encode()
        tokens = encoded.indices.to_pylist()
        self._templates = templates
        self._vocabulary = encoded.dictionary
        self._sizes = words.counts.tolist()
        self._automaton = SuffixAutomaton(
            [tokens[a:b] for a, b in pairwise(words.bounds)]
        )

    def scan(self, texts: pa.Array) -> Columns:
        words = Words.of(texts)
        findings = [[] for _ in texts]
        scores = np.zeros(len(texts))
        for row, matches in self._matches(words).items():
            names, notices = list(self._names(matches)), list(self._notices(matches))
            findings[row] = [
                self._finding(x) for x in sorted(names + self._best_fits(notices))
            ]
            scores[row] = max(map(self._coverage, names + notices), default=0)
        return {"n_words": words.counts, "findings": findings, "score": scores}

    def _matches(self, words: Words) -> dict[int, list[tuple[int, int, int]]]:
        """Return the (end, state, length) of each sufficiently long match, keyed by row index."""
        tokens = (
            pc.index_in(words.strings(), self._vocabulary)
            .fill_null(_UNKNOWN_WORD)
            .to_numpy()
        )
        tokens = np.insert(tokens, words.bounds[1:], _UNKNOWN_WORD)
        # One unknown word resets the automaton, so the rest of a run of them can be skipped.
        is_known = tokens != _UNKNOWN_WORD
        positions = np.flatnonzero(is_known | np.roll(is_known, 1))
        states, lengths = self._automaton.matching_statistics(
            tokens[positions].tolist()
        )
        match_steps = np.flatnonzero(
            np.array(lengths) >= min(MIN_MATCH_WORDS, *self._sizes)
        )
        text_starts = words.bounds + np.arange(len(words.bounds))
        rows = np.searchsorted(text_starts, positions[match_steps], "right") - 1
        ends = positions[match_steps] - text_starts[rows] + 1
        matches = defaultdict(list)
        for step, row, end in zip(
            match_steps.tolist(), rows.tolist(), ends.tolist(), strict=True
        ):
            matches[row].append((end, states[step], lengths[step]))
        return matches

    def _names(self, matches: list[tuple[int, int, int]]) -> Iterator[_MatchChain]:
        for end, state, length in matches:
            for template in self._automaton.wholes[state]:
                size = self._sizes[template]
                if size <= length and self._templates[template].is_name:
                    yield _MatchChain(end - size, end, template, size, size)

    def _notices(self, matches: list[tuple[int, int, int]]) -> Iterator[_MatchChain]:
        """Yield the best chain ending at each occurrence of a long match in a notice template."""
        longest_by_start = {
            end - length: (end, state) for end, state, length in matches
        }
        chains = defaultdict(list)
        for start, (end, state) in longest_by_start.items():
            occurrences = (
                self._automaton.ends[state] if end - start >= MIN_MATCH_WORDS else ()
            )
            for template, template_end in occurrences:
                if not self._templates[template].is_name:
                    match = _MatchChain(start, end, template, template_end, end - start)
                    chains[template].append(_extend_best_chain(chains[template], match))
                    yield chains[template][-1]

    def _best_fits(self, notices: list[_MatchChain]) -> list[_MatchChain]:
        """Select notices that meet `MIN_COVERAGE` and are not mostly overlapped by better ones."""
        selected, covered_positions = [], set()
        candidates = (
            chain for chain in notices if self._coverage(chain) >= MIN_COVERAGE
        )
        for notice in sorted(
            candidates, key=lambda x: (-x.covered * self._coverage(x), x.template)
        ):
            span = range(notice.start, notice.end)
            if 2 * len(covered_positions.intersection(span)) < len(span):
                selected.append(notice)
                covered_positions.update(span)
        return selected

    def _coverage(self, chain: _MatchChain) -> float:
        return chain.covered / self._sizes[chain.template]

    def _finding(self, chain: _MatchChain) -> tuple:
        label = self._templates[chain.template].label
        is_base = chain.template < len(BASE_NAMES)
        return chain.start, chain.end, label, self._coverage(chain), is_base


def _extend_best_chain(chains: list[_MatchChain], match: _MatchChain) -> _MatchChain:
    """Extend the earlier chain that maximizes coverage with `match`, or return `match` alone."""
    best = match
    for chain in takewhile(
        lambda x: match.start - x.end <= MAX_GAP_WORDS, reversed(chains)
    ):
        template_advance = match.template_end - chain.template_end
        gain = min(match.covered, match.end - chain.end, template_advance)
        if gain > 0 and template_advance - match.covered <= MAX_GAP_WORDS:
            extended = match._replace(start=chain.start, covered=chain.covered + gain)
            best = max(best, extended, key=lambda x: x.covered)
    return best
