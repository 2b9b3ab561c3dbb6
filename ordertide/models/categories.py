"""Infer a product's category from the words in its name."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    explode,
    lit,
    log,
    log1p,
    lower,
    mode,
    regexp_extract_all,
    struct,
    when,
    zeroifnull,
)

from ordertide.feeds import NULL_LIKE_STRINGS
from ordertide.operators.combine import lookup_join, tiled_join, union_all
from ordertide.session import materialize

# Smoothing strength: a word needs about this many occurrences to outweigh the category prior.
PRIOR_WEIGHT = 10


def predict_categories(products: DataFrame, held_out: Column) -> DataFrame:
    """Predict the category of each product that is unlabelled or `held_out` for evaluation.

    All other products form the training set. A name found in it (case-insensitive) gets its most
    frequent category. Unseen names are classified by naive Bayes over their words.
    """
    valid_category = when(~col("category").isin(*NULL_LIKE_STRINGS), col("category"))
    catalogue = materialize(
        products.groupBy("product_id").agg(
            F.max("product_name").alias("product_name"),
            F.max(valid_category).alias("known_category"),
        )
    )
    is_training = col("known_category").isNotNull() & ~held_out
    train_df = catalogue.filter(is_training).withColumnRenamed(
        "known_category", "category"
    )
    inference_df = catalogue.filter(~is_training)
    bayes_predictions = _classify(
        inference_df.select("product_name").distinct(), train_df
    )
    lowercase_name = lower("product_name").alias("spelling")
    category_by_name = train_df.groupBy(lowercase_name).agg(
        mode("category", deterministic=True).alias("usual")
    )
    classified = lookup_join(inference_df, bayes_predictions, "product_name").select(
        "*", lowercase_name
    )
    return lookup_join(classified, category_by_name, "spelling", "left").selectExpr(
        *catalogue.columns, "coalesce(usual, likeliest) AS predicted_category"
    )


def _classify(names: DataFrame, train_df: DataFrame) -> DataFrame:
    """Return the most likely category for each product name using naive Bayes.

    The score is log P(category) plus, per word, log(P(category | word) / P(category)). Up to a
    constant, a word contributes nothing to categories it never occurred in. Among categories that
    share no word with a name, only the most frequent can score highest, so the rest are pruned.
    """
    category_counts = train_df.groupBy("category").agg(count("*").alias("size"))
    num_examples, majority_class = category_counts.agg(
        F.sum("size"), F.max(struct("size", "category"))
    ).first()
    if not num_examples:
        return names.withColumn("likeliest", lit(None).cast("string"))
    prior = col("size") / num_examples
    word_counts = (
        train_df.select("category", _words()).groupBy("word", "category").count()
    )
    word_scores = lookup_join(word_counts, category_counts, "category").withColumn(
        "evidence", log1p(col("count") / (PRIOR_WEIGHT * prior))
    )
    # The join is skewed on both sides: a common word occurs in many names and in every category.
    word_matches = tiled_join(
        names.select("product_name", _words()), materialize(word_scores), ["word"]
    )
    fallback = names.withColumns(
        {key: lit(value) for key, value in majority_class.asDict().items()}
    )
    score = log(prior) + zeroifnull(F.sum("evidence"))
    return (
        union_all([word_matches, fallback])
        .groupBy("product_name", "category", "size")
        .agg(F.round(score, 9).alias("score"))
        .groupBy("product_name")
        .agg(F.max(struct("score", "category"))["category"].alias("likeliest"))
    )


def _words() -> Column:
    words = regexp_extract_all(lower("product_name"), lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    return explode(array_distinct(words)).alias("word")
