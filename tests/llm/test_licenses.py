import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ordertide.llm import queries
from ordertide.llm.license_templates import BASE_NAMES, COMMON_TEMPLATES, Template
from ordertide.llm.licenses import scan_licenses
from ordertide.llm.suffix_automaton import SuffixAutomaton
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_docs_df,
    generate_text,
    with_conflicting_columns,
    words_of,
)
from tests.support import make_dataframe

NOTICES = {
    template.label: template.text
    for template in COMMON_TEMPLATES
    if not template.is_name
}


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.text("abc", min_size=1, max_size=12), min_size=1, max_size=4),
    st.text("abcd"),
)
def test_matching_statistics_match_brute_force(sequences, text):
    automaton = SuffixAutomaton([seq.encode() for seq in sequences])
    for end, (state, length) in enumerate(
        zip(*automaton.matching_statistics(text.encode())), 1
    ):
        longest_match = next(
            text[i:end]
            for i in range(end + 1)
            if any(text[i:end] in seq for seq in sequences)
        )
        assert length == len(longest_match)
        positions = [
            (n, i) for n, seq in enumerate(sequences) for i in range(1, len(seq) + 1)
        ]
        expected_ends = [
            (n, i) for n, i in positions if sequences[n][:i].endswith(longest_match)
        ]
        assert sorted(automaton.ends[state]) == expected_ends
        full_matches = {
            n for n in automaton.wholes[state] if len(sequences[n]) <= length
        }
        assert full_matches == {
            n for n, seq in enumerate(sequences) if longest_match.endswith(seq)
        }


def test_finds_all_occurrences_of_base_license_names(spark, tmp_path):
    rng = random.Random(4)
    fragments = [
        *"GNU general public License apache CC by mit é".split(),
        "gnu general public",
        "\n-",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *NOTICES.values(),
        *(" ".join(rng.choices(fragments, k=n % 30)) for n in range(300)),
        f"{generate_text(1, 300_000)} MIT_License",
    ]
    create_docs_df(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    actual = collect_by_doc_id(queries.license_scan(spark, str(tmp_path)))
    names = {label: words_of(name) for label, name, _ in BASE_NAMES}
    for doc_id, words in enumerate(map(words_of, texts)):
        matches = {
            start: label
            for label, name in names.items()
            for start in range(len(words))
            if words[start : start + len(name)] == name
        }
        offset_bounds = (min(matches, default=None), max(matches, default=None))
        labels = set(matches.values())
        row = actual[doc_id]
        assert row[1:6] == (
            len(words),
            len(matches),
            *offset_bounds,
            ",".join(sorted(labels)),
        )
        assert labels <= set(row.labels.split(",")) and 0 <= row.score <= 1


def test_distinguishes_similar_license_notices(spark):
    texts = [f"{generate_text(1, 9)} {notice} end" for notice in NOTICES.values()]
    actual = collect_by_doc_id(scan_licenses(create_docs_df(spark, texts)))
    for doc_id, (label, notice) in enumerate(NOTICES.items()):
        assert actual[doc_id].labels == [label]
        assert (9, 9 + len(words_of(notice)), label, 1.0, False) in actual[
            doc_id
        ].findings


def test_matches_are_chained_across_edits_but_not_across_long_gaps(spark):
    # Deliberately altered copies of a notice.
    words = NOTICES["mit"].split()
    reworded = (
        " ".join(words)
        .replace("any person", "any client of Example")
        .replace("merge,", "")
    )
    fragmented = f" {generate_text(1, 30)} ".join(
        " ".join(words[n : n + 20]) for n in range(0, 100, 20)
    )
    actual = collect_by_doc_id(
        scan_licenses(
            create_docs_df(spark, [reworded, fragmented, f"{reworded} {reworded}"])
        )
    )
    (finding,) = actual[0].findings
    assert (
        finding[:3] == (0, len(words_of(reworded)), "mit")
        and 0.9 < finding.coverage < 1
    )
    assert actual[1].labels == [] and 0.1 < actual[1].score < 0.4
    assert len(actual[2].findings) == 2


def test_handles_custom_templates_edge_case_rows_and_empty_input(spark):
    terms = generate_text("terms", 20)
    templates = [
        Template("first", terms),
        Template("tied", terms),
        Template("x", "WTFPL", True),
    ]
    docs = with_conflicting_columns(
        make_dataframe(spark, [(None, f"{terms} wtfpl")] * 2 + [(1, None)], DOCS_SCHEMA)
    )
    actual = scan_licenses(docs, templates).select("labels", "score", "label").collect()
    assert actual == [(["first", "x"], 1, "mine")] * 2 + [([], 0, "mine")]
    assert scan_licenses(docs.limit(0)).collect() == []
    with pytest.raises(ValueError, match="no words"):
        scan_licenses(docs, [Template("blank", "...")])
