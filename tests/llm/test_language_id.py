import random
from itertools import pairwise, product
from zlib import crc32

import numpy as np
import pytest

from ordertide.llm import queries
from ordertide.llm.chain_crf import forward_backward
from ordertide.llm.language_id import identify_languages, train_language_model
from tests.llm.corpus import (
    DOCS_SCHEMA,
    collect_by_doc_id,
    create_docs_df,
    with_conflicting_columns,
)
from tests.support import make_dataframe

LABELLED_DOCS_SCHEMA = f"{DOCS_SCHEMA}, lang string"

# Synthetic languages. The word "na" is shared by all of them.
SYLLABLES = {
    "aa": "ka lo mi tu ren",
    "bb": "sch ter ung bei ach",
    "cc": "по ру ски да жи",
}


def generate_sentence(lang: str, num_words: int, seed: object = 0) -> str:
    rng = random.Random(f"{lang}{seed}")
    syllables = SYLLABLES[lang].split()
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return " ".join("na" if n % 7 == 3 else word for n, word in enumerate(words))


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_sentence(lang, 60, n), lang)
        for n, lang in enumerate([*SYLLABLES] * 20)
    ]
    edge_cases = [
        (90, None, "dd"),
        (91, "123", "ee"),
        (92, "kalo", None),
        (None, "kalo", "ff"),
        rows[0],
    ]
    return train_language_model(
        with_conflicting_columns(
            make_dataframe(spark, rows + edge_cases, LABELLED_DOCS_SCHEMA)
        )
    )


def test_forward_backward_matches_a_sum_over_all_paths():
    rng = np.random.default_rng(0)
    lengths = np.array([2, 4, 1, 4])
    emissions = rng.normal(size=(11, 3))
    transitions = rng.normal(size=(3, 3))
    marginals = np.zeros((11, 3))
    transition_counts = np.zeros((3, 3))
    for positions in np.split(np.arange(11), np.cumsum(lengths)[:-1]):
        paths = list(product(range(3), repeat=len(positions)))
        scores = [
            emissions[positions, x].sum() + transitions[x[:-1], x[1:]].sum()
            for x in paths
        ]
        for path, weight in zip(paths, np.exp(scores) / np.exp(scores).sum()):
            marginals[positions, path] += weight
            for transition in pairwise(path):
                transition_counts[transition] += weight
    actual = forward_backward(emissions, transitions, lengths)
    assert np.allclose(actual[0], marginals) and np.allclose(
        actual[1], transition_counts
    )


def test_detects_language_switches_and_labels_shared_words_from_context(spark, model):
    assert model.languages == list(SYLLABLES)
    text = " ".join(
        [
            generate_sentence("aa", 20),
            generate_sentence("cc", 50),
            generate_sentence("bb", 10),
        ]
    )
    (row,) = identify_languages(create_docs_df(spark, [text]), model).collect()
    assert row.language_spans == [(0, 20, "aa"), (20, 70, "cc"), (70, 80, "bb")]
    assert (row.lang_pred, row.score) == ("cc", pytest.approx(50 / 80, abs=0.03))


def test_prediction_uses_full_text_and_is_undetermined_without_words(spark, model):
    long_text = f"{generate_sentence('aa', 100_000)} {generate_sentence('bb', 150_000)}"
    rows = [
        *enumerate([None, "", "12   \U0001f600 ?", long_text]),
        *[(None, "Kalomi")] * 2,
    ]
    actual = identify_languages(
        with_conflicting_columns(make_dataframe(spark, rows, DOCS_SCHEMA)), model
    ).collect()
    assert [row.lang_pred for row in actual] == ["und", "und", "und", "bb", "aa", "aa"]
    assert all(
        (row.score, row.language_spans, row.label) == (0, [], "mine")
        for row in actual[:3]
    )


def test_tie_resolves_to_first_language(spark, model):
    zero_weight_crf = model.crf._replace(
        weights=0 * model.crf.weights, transitions=0 * model.crf.transitions
    )
    row = identify_languages(
        create_docs_df(spark, ["ski"]), model._replace(crf=zero_weight_crf)
    ).first()
    assert (row.lang_pred, row.score) == ("aa", pytest.approx(1 / 3))


def test_handles_empty_training_set_and_empty_input(spark):
    empty_model = train_language_model(make_dataframe(spark, [], LABELLED_DOCS_SCHEMA))
    assert identify_languages(create_docs_df(spark, []), empty_model).collect() == []
    assert identify_languages(create_docs_df(spark, ["kalo"]), empty_model).first()[
        2:
    ] == ("und", 0, [])


def test_held_out_accuracy_on_sample_data(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    ground_truth = collect_by_doc_id(
        queries.read_table(spark, data_dir, "documents").drop("text")
    )
    predictions = collect_by_doc_id(queries.language_id(spark, data_dir))
    assert predictions.keys() == ground_truth.keys()
    assert all(
        row.held_out == (crc32(str(n).encode()) % 5 == 0)
        for n, row in predictions.items()
    )
    is_correct = [
        row.lang_pred == ground_truth[n].lang
        for n, row in predictions.items()
        if row.held_out
    ]
    assert np.mean(is_correct) > 0.97
