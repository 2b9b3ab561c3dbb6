import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ordertide.llm.quality import (
    drop_low_quality,
    score_quality,
    parse_url_site,
    with_site_priors,
)
from ordertide.llm.queries import read_table
from tests.llm.corpus import (
    DOCS_SCHEMA,
    collect_by_doc_id,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_multiset, make_dataframe

LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"
SITE_COLUMNS = {"host": "source", "path": "lang"}
SITE_DOCS_SCHEMA = f"{DOCS_SCHEMA}, source string, lang string"


def generate_synthetic_text(seed: int, num_words: int) -> str:
    """Generate text: low quality if `seed % 4` is 1, toxic (made-up insults) if 2, otherwise clean."""
    rng, words = random.Random(seed), generate_text(seed, num_words).split()
    if seed % 4 == 1:
        words = [f"{word.upper()}!! |" for word in words]
    if seed % 4 == 2:
        words[::25] = rng.choices(["grobble", "snarfish", "blurgh"], k=len(words[::25]))
    return " ".join(words) + "."


def test_site_priors_adjust_borderline_scores_by_strength_of_evidence(spark):
    def make_site_rows(
        host: str | None, path: str | None, num_good: int, num_bad: int
    ) -> list[tuple]:
        return [(host, path, p) for p in [0.99] * num_good + [0.01] * num_bad + [0.5]]

    rows = [
        row
        for n in range(20)
        for row in make_site_rows(f"host{n}", None, 10 * n, 200 - 10 * n)
    ]
    rows += make_site_rows("large", "docs", 190, 10) + make_site_rows(
        "large", "ads", 5, 45
    )
    rows += make_site_rows("large", "new", 0, 0)
    rows += (
        make_site_rows("sparse", None, 2, 0)
        + make_site_rows("unseen", None, 0, 0)
        + make_site_rows(None, "docs", 0, 9)
    )
    predictions = spark.createDataFrame(rows, "host string, path string, p_good double")
    scored = with_site_priors(with_conflicting_columns(predictions)).collect()
    borderline = {
        (row.host, row.path): row.score for row in scored if row.p_good == 0.5
    }
    assert len(scored) == len(rows)
    assert [borderline["unseen", None], borderline[None, "docs"]] == pytest.approx(
        [0.5, 0.5]
    )
    assert 0.5 < borderline["sparse", None] < borderline["large", "docs"]
    assert (
        borderline["large", "ads"]
        < 0.5
        < borderline["large", "new"]
        < borderline["large", "docs"]
    )


def test_site_priors_ignore_sampling_noise(spark):
    rng = random.Random(1)
    rows = [
        (f"host{n % 50}", str(n % 3), float(rng.random() < 0.7)) for n in range(10_000)
    ]
    predictions = spark.createDataFrame(rows, "host string, path string, p_good double")
    rates = (
        with_site_priors(predictions)
        .agg(F.min("path_rate"), F.max("path_rate"))
        .first()
    )
    assert rates == pytest.approx((0.7, 0.7), abs=0.04)


def test_parse_url_site_extracts_host_and_first_directory(spark):
    urls = [
        "https://WWW.a.example/blog/x/1?q=/y/",
        "http://a.example/page",
        "no url",
        None,
    ]
    actual = (
        make_dataframe(spark, zip(urls), "url string")
        .select(*parse_url_site(col("url")))
        .collect()
    )
    assert actual == [
        ("a.example", "blog"),
        ("a.example", ""),
        (None, None),
        (None, None),
    ]


@pytest.mark.usefixtures("as_on_a_cluster")
def test_drops_low_quality_toxic_and_wordless_rows_and_preserves_others(spark):
    word_counts = [*(40 + n for n in range(300)), *[100_000] * 4]
    rows = [
        (n, generate_synthetic_text(n, num_words), f"s{n % 3}", None)
        for n, num_words in enumerate(word_counts)
    ]
    clean_rows = [row for row in rows if row[0] % 4 in (0, 3)]
    edge_cases = [clean_rows[0], (None, generate_synthetic_text(400, 90), None, None)]
    wordless_rows = [
        (500, None, "s1", "en"),
        (501, "", None, "en"),
        (502, "?!", "s1", None),
    ]
    labels = [(n, int(n % 4 != 1), int(n % 4 == 2)) for n in range(200)]
    labels += [
        labels[0],
        (200, None, 0),
        (201, 0, None),
        (None, 0, 1),
        (500, 1, 0),
        (999, 0, 1),
    ]
    docs = with_conflicting_columns(
        make_dataframe(spark, rows + edge_cases + wordless_rows, SITE_DOCS_SCHEMA)
    )
    filtered_df = drop_low_quality(
        docs,
        with_conflicting_columns(make_dataframe(spark, labels, LABELS_SCHEMA)),
        **SITE_COLUMNS,
    )
    assert filtered_df.columns == docs.columns
    assert to_multiset(row[:4] for row in filtered_df.collect()) == to_multiset(
        clean_rows + edge_cases
    )


def test_keeps_all_documents_when_labels_are_empty(spark):
    docs = make_dataframe(spark, [(1, "A text.", "s", "en")], SITE_DOCS_SCHEMA)
    labels = make_dataframe(spark, [], LABELS_SCHEMA)
    assert score_quality(docs, labels, **SITE_COLUMNS).first().keep
    assert score_quality(docs.limit(0), labels, **SITE_COLUMNS).collect() == []


def test_held_out_retention_rates_on_sample_data(spark, data_root):
    docs, labels = (
        read_table(spark, str(data_root / "sf0.1"), x) for x in ("documents", "labels")
    )
    scores = collect_by_doc_id(
        score_quality(docs, labels.filter("doc_id % 4 > 0"), **SITE_COLUMNS)
    )

    def compute_retention_rate(condition: str) -> float:
        held_out = labels.filter(f"doc_id % 4 = 0 AND {condition}").collect()
        return np.mean([scores[row.doc_id].keep for row in held_out])

    assert compute_retention_rate("quality = 1 AND toxic = 0") > 0.99
    assert (
        compute_retention_rate("quality = 0") < 0.03
        and compute_retention_rate("toxic = 1") < 0.03
    )
