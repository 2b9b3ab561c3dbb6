"""Document quality scoring with hierarchical empirical Bayes.

A text classifier estimates the probability that each document is good (neither junk nor toxic).
These probabilities are summed by path and by host to form beta posteriors for the rate of good
documents. Each path is shrunk toward its host and each host toward the corpus, with the shrinkage
estimated from the variance among paths and among hosts. The path posterior then replaces the corpus
rate as the document's prior, so site quality decides borderline texts but barely affects confident
predictions.

Every row is scored, including duplicates. A null host uses the corpus prior, and a null path is
treated as empty. Text with no words is rejected; a score equal to the threshold is kept.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    try_divide,
    try_parse_url,
)

from ordertide.llm.bloom import anti_join_by_doc_id
from ordertide.llm.text_classifier import (
    TRAINING_DOCUMENTS,
    classify_texts,
    train_text_classifier,
)
from ordertide.operators.combine import lookup_join
from ordertide.session import materialize

THRESHOLD = 0.5

# Lower and upper bounds on the prior weight, as a pseudo-count of documents.
_PRIOR_WEIGHTS = (2.0, 1e6)


def parse_url_site(url: Column) -> tuple[Column, Column]:
    """Extract a URL's host (without `www.`) and top-level directory, or nulls if it is invalid."""
    host, path = (try_parse_url(url, lit(part)) for part in ("HOST", "PATH"))
    return regexp_replace(lower(host), r"^www\.", ""), regexp_extract(
        path, "^/([^/]*)/", 1
    )


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: Column | str,
    path: Column | str,
    threshold: float = THRESHOLD,
    max_training_documents: int = TRAINING_DOCUMENTS,
) -> DataFrame:
    """Train on `labels` and score every row of `docs`, ignoring any extra columns.

    Returns `doc_id`, the classifier's `p_junk` and `p_toxic`, the posteriors `host_rate` and
    `path_rate`, the final `score` and a `keep` flag.
    """
    models = train_text_classifier(docs, labels, max_training_documents)
    site_docs = docs.select("doc_id", "text", host, path).toDF(
        "doc_id", "text", "host", "path"
    )
    predictions = classify_texts(site_docs, models).drop("text")
    scored = with_site_priors(
        predictions.withColumn("p_good", expr("(1 - p_junk) * (1 - p_toxic)"))
    )
    keep = (col("score") >= threshold).alias("keep")
    return scored.select(
        "doc_id", "p_junk", "p_toxic", "host_rate", "path_rate", "score", keep
    )


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, host: Column | str, path: Column | str
) -> DataFrame:
    """Drop rows rejected by `score_quality` and any that share their ID. Others are unchanged."""
    return anti_join_by_doc_id(
        docs, score_quality(docs, labels, host, path).filter("NOT keep")
    )


def with_site_priors(predictions: DataFrame) -> DataFrame:
    """Add `host_rate`, `path_rate` and `score` to rows with `host`, `path` and `p_good`.

    Uses leave-one-out posteriors to avoid double-counting a document's own prediction.
    """
    site_exprs = ["string(host) AS host", "coalesce(string(path), '') AS path"]
    rows = materialize(predictions.selectExpr(*site_exprs, "struct(*) AS row"))
    paths = materialize(
        rows.groupBy("host", "path").agg(
            count("*").alias("path_size"), F.sum("row.p_good").alias("path_good")
        )
    )
    base_rate = paths.agg((F.sum("path_good") + 1) / (F.sum("path_size") + 2)).first()[
        0
    ]
    base_rate = lit(base_rate or 0.5)
    p_good = col("row.p_good")

    hosts = paths.filter("host IS NOT NULL").groupBy("host")
    hosts = hosts.agg(
        F.sum("path_size").alias("host_size"), F.sum("path_good").alias("host_good")
    )
    host_weight = _estimate_prior_weight(hosts, "host", base_rate)
    sites = materialize(lookup_join(paths, hosts, "host"))
    path_weight = _estimate_prior_weight(
        sites, "path", _posterior_mean("host", base_rate, host_weight)
    )

    host_rate = _posterior_mean("host", base_rate, host_weight, p_good)
    path_rate = _posterior_mean("path", host_rate, path_weight, p_good)
    good = p_good * path_rate / base_rate
    bad = (1 - p_good) * (1 - path_rate) / (1 - base_rate)
    row = col("row").withField("host_rate", host_rate).withField("path_rate", path_rate)
    row = row.withField("score", good / (good + bad))
    return (
        lookup_join(rows, sites, ["host", "path"], "left")
        .select(row.alias("row"))
        .select("row.*")
    )


def _posterior_mean(
    level: str, prior: Column, weight: float, left_out: Column | None = None
) -> Column:
    """Return the mean of a site's beta posterior, falling back to the prior for a missing site."""
    good = col(f"{level}_good")
    size = col(f"{level}_size")
    if left_out is not None:
        good, size = good - left_out, size - 1
    return coalesce((good + weight * prior) / (size + weight), prior)


def _estimate_prior_weight(sites: DataFrame, level: str, prior: Column) -> float:
    """Estimate the beta prior weight by method of moments; high if sites differ only by chance."""
    good = col(f"{level}_good")
    size = col(f"{level}_size")
    variance = prior * (1 - prior)
    excess_variance = F.sum(size * (good / size - prior) ** 2 - variance)
    correlation = sites.agg(
        try_divide(excess_variance, F.sum((size - 1) * variance))
    ).first()[0]
    min_weight, max_weight = _PRIOR_WEIGHTS
    return max(1 / max(correlation or 0, 1 / max_weight) - 1, min_weight)
