"""Tests that the ML models avoid data leakage and handle degenerate input."""

from collections import defaultdict
from datetime import date
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from shopstrata.models import propensity
from shopstrata.models.clusters import with_clusters
from shopstrata.models.grades import with_imputed_grades
from shopstrata.plans import shared_sql as sql
from shopstrata.plans.year_end import THIRD_QUARTER_END
from shopstrata.sources.shop import Export
from shopstrata.tables import EXTERNAL_CATALOG
from tests.support import make_df, collect_rows, collect_sorted_rows

BUYER_OUTCOMES_SQL = f"""
SELECT customer_id, recency, frequency, monetary, spend IS NOT NULL AS repurchased, coalesce(spend, 0) AS actual_spend
FROM {sql.measures("2025-09-30", "(SELECT * FROM shop_orders WHERE order_date <= DATE '2025-09-30')")}
LEFT JOIN (
    SELECT customer_id, sum(total_amount) AS spend FROM {sql.VALID_ORDERS_TABLE}
    WHERE order_date BETWEEN DATE '2025-10-01' AND DATE '2025-12-31' GROUP BY 1
) USING (customer_id)
"""

PURCHASES_SQL = f"""
SELECT customer_id, product_id, min(order_date)
FROM shop_order_lines JOIN {sql.VALID_ORDERS_TABLE} USING (order_id) GROUP BY 1, 2
"""


def compute_roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


@pytest.mark.parametrize(
    "recencies",
    [[], [5], [5] * 9, [5, 6, 6], [0] * 2000 + [1, 30, 900, 27_000]],
    ids=len,
)
def test_few_distinct_points_are_assigned_separate_clusters(spark, recencies):
    rows = [(days, 1, Decimal(-1)) for days in recencies]
    clustered = with_clusters(
        make_df(spark, "recency int, frequency long, monetary decimal(18,2)", rows)
    )
    assignments = set(collect_rows(clustered.select("recency", "cluster")))
    assert sorted(cluster for _, cluster in assignments) == list(
        range(1, len(set(recencies)) + 1)
    )


def test_spend_predictions_ignore_orders_after_cutoff(spark, medium_export):
    orders = Export(spark, medium_export).orders

    def predict_spend_by_customer(input_orders) -> dict[int, float]:
        predictions = propensity.predict_spend(input_orders, THIRD_QUARTER_END, 92)
        return dict(collect_rows(predictions.select("customer_id", "predicted_spend")))

    past_orders = orders.where(F.col("order_date") <= THIRD_QUARTER_END)
    assert predict_spend_by_customer(orders) == pytest.approx(
        predict_spend_by_customer(past_orders), rel=1e-9
    )


def test_repurchase_probabilities_vary_across_small_customer_sample(
    spark, small_export
):
    orders = Export(spark, small_export).orders
    sample_orders = orders.join(
        orders.select("customer_id").distinct().orderBy("customer_id").limit(30),
        "customer_id",
    )
    probabilities = collect_rows(
        propensity.predict_repurchase(sample_orders, THIRD_QUARTER_END, 92).select(
            "probability"
        )
    )
    assert len(set(probabilities)) > len(probabilities) / 2


def collect_recommendations(recommendations) -> dict[int, list[int]]:
    """Return each customer's ranked products, asserting consecutive positions and non-increasing scores."""
    products_by_customer = defaultdict(list)
    last_score = {}
    for customer, position, product, score in collect_sorted_rows(recommendations):
        products_by_customer[customer].append(product)
        assert position == len(products_by_customer[customer])
        assert score <= last_score.get(customer, np.inf)
        last_score[customer] = score
    return products_by_customer


@pytest.mark.parametrize(
    ("entries", "predicted"),
    [
        (
            [("oat bar", "a")] * 9
            + [("toffee bar", "e")] * 8
            + [("oat", "E"), (None, "b")] * 30,
            ["a", "e", "e", "a"],
        ),
        ([("oat bar", "unknown")], [None] * 4),
    ],
)
def test_grade_imputation_ignores_name_case_and_falls_back_to_most_common_grade(
    spark, entries, predicted
):
    catalog = make_df(
        spark,
        EXTERNAL_CATALOG,
        [(key, text, 0, grade, None) for key, (text, grade) in enumerate(entries)],
    )
    product_rows = [
        (key, None, name, "unknown")
        for key, name in enumerate(["Oat", "toffee", "TOFFEE", ""])
    ]
    products = make_df(
        spark,
        "product_id long, brand string, product_name string, nutri_grade string",
        product_rows,
    )
    assert collect_sorted_rows(with_imputed_grades(products, catalog)) == [
        (key, None, g, g) for key, g in enumerate(predicted)
    ]
