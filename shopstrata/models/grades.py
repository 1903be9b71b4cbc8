"""Impute missing nutrition grades from the tokens in a product's brand and name.

The classifier is naive Bayes, stored as a table of tokens: training is an aggregation and prediction
is a join, so the vocabulary can be of any size.
"""

import math
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstrata.functions.text import search_term, tokens
from shopstrata.operators.enrichment import GRADES, valid_grade_or_null
from shopstrata.operators.joins import lookup_join
from shopstrata.session import materialise, run_concurrently

# Pseudo-count per token, split according to the class priors, so that a rare token cannot decide a grade alone.
_SMOOTHING = 20


def with_imputed_grades(enriched: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each product's ``looked_up_grade`` and ``predicted_grade``, and the first non-null as ``nutri_grade``.

    The model is trained on the catalogue entries that have non-null text and a grade from a to e.
    """
    valid_entries = catalog.filter(
        F.isnotnull("text") & F.col("nutri_grade").isin(*GRADES)
    )
    distinct_entries = valid_entries.select(
        "entry_id", "nutri_grade", "text"
    ).distinct()
    products = enriched.select(
        "product_id",
        valid_grade_or_null("nutri_grade").alias("looked_up_grade"),
        tokens(search_term()).alias("tokens"),
    )
    train_df, products = run_concurrently(
        catalog.sparkSession,
        partial(
            materialise,
            distinct_entries.select("nutri_grade", tokens("text").alias("tokens")),
            "examples",
        ),
        partial(materialise, products, "products"),
    )
    grade_counts = dict(train_df.groupBy("nutri_grade").count().collect())
    priors = {
        grade: grade_counts[grade] / sum(grade_counts.values())
        for grade in GRADES
        if grade in grade_counts
    }

    if priors:
        products = _with_prediction(
            products, _compute_log_likelihood_ratios(train_df, priors), priors
        )
    else:
        products = products.withColumn("predicted_grade", F.lit(None).cast("string"))
    grade_columns = ["looked_up_grade", "predicted_grade"]
    return products.select(
        "product_id", *grade_columns, F.coalesce(*grade_columns).alias("nutri_grade")
    )


def _compute_log_likelihood_ratios(
    train_df: DataFrame, priors: dict[str, float]
) -> DataFrame:
    """Compute the smoothed ``log(P(grade | token) / P(grade))`` for each token and grade."""
    log_ratios = (
        F.expr(
            f"log((count_if(nutri_grade = '{grade}') + {_SMOOTHING * prior}D) / (count(*) + {_SMOOTHING}) / {prior}D)"
        ).alias(f"for_{grade}")
        for grade, prior in priors.items()
    )
    return (
        train_df.select("nutri_grade", F.explode("tokens").alias("token"))
        .groupBy("token")
        .agg(*log_ratios)
    )


def _with_prediction(
    products: DataFrame, log_ratios: DataFrame, priors: dict[str, float]
) -> DataFrame:
    product_tokens = products.select(
        "product_id", "looked_up_grade", F.explode_outer("tokens").alias("token")
    )
    scores = (
        f"(zeroifnull(sum(for_{grade})) + {math.log(prior)}D AS score, '{grade}' AS grade)"
        for grade, prior in priors.items()
    )
    return (
        lookup_join(product_tokens, log_ratios, "token", "left", spread_by="product_id")
        .groupBy("product_id", "looked_up_grade")
        .agg(F.expr(f"array_max(array({', '.join(scores)})).grade predicted_grade"))
    )
