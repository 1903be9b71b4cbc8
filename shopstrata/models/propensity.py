"""Predict whether a buyer will order again in the next period, and how much they will spend.

Both models are trained on the period just before the cutoff, with features computed as of its start
and labels taken from the orders within it. Buyers are then scored on their features as of the
cutoff. Later orders only populate the outcome columns, which are used to evaluate the predictions.
"""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstrata.functions.money import cents, total
from shopstrata.operators.rfm import MEASURES
from shopstrata.operators.sales import filter_valid_orders
from shopstrata.session import materialise, run_concurrently

_FEATURES = (
    "log1p(recency)",
    "sqrt(recency)",
    "log(frequency)",
    "log1p(greatest(monetary, 0) / double(frequency))",
    "log1p(tenure)",
    "log1p(orders_last_quarter)",
    "log1p(orders_last_year)",
    # Expected number of orders since the last one, given the buyer's historical order rate.
    "log1p(recency * frequency / (tenure - recency + 90))",
)
# L2 penalty on the standardised weights. It is divided by the number of examples, so it stabilises small fits.
_RIDGE = 2.0


def _build_train_and_test_sets(
    orders: DataFrame, cutoff: date, horizon_days: int
) -> tuple[DataFrame, DataFrame]:
    """Return buyer features and next-period labels as of one period before the cutoff (train) and the cutoff (test)."""
    train_cutoff = cutoff - timedelta(days=horizon_days)
    is_past = F.col("age") >= 0
    snapshots = materialise(
        filter_valid_orders(orders)
        .withColumn("as_of", F.explode(F.lit([train_cutoff, cutoff])))
        .withColumn("age", F.datediff("as_of", "order_date"))
        .filter(F.col("age") >= -horizon_days)
        .groupBy("customer_id", "as_of")
        .agg(
            F.expr("min(age) FILTER (WHERE age >= 0) recency"),
            F.expr("max(age) tenure"),
            F.count_if(is_past).alias("frequency"),
            total(F.when(is_past, cents("total_amount"))).alias("monetary"),
            F.expr("count_if(age BETWEEN 0 AND 91) orders_last_quarter"),
            F.expr("count_if(age BETWEEN 0 AND 365) orders_last_year"),
            F.bool_or(~is_past).alias("repurchased"),
            total(F.when(~is_past, cents("total_amount"))).alias("actual_spend"),
        )
        .filter("frequency > 0"),
        "buyers",
    )
    return snapshots.filter(F.col("as_of") == train_cutoff), snapshots.filter(
        F.col("as_of") == cutoff
    )


def _to_labeled_features(buyers: DataFrame, label_expr: str) -> DataFrame:
    features = array_to_vector(F.expr(f"array({', '.join(_FEATURES)})"))
    return buyers.select(features.alias("features"), F.expr(label_expr).alias("label"))


def _linear_score(model: LogisticRegressionModel | LinearRegressionModel) -> Column:
    terms = (
        f"{float(weight)}D * {feature}"
        for weight, feature in zip(model.coefficients, _FEATURES)
    )
    return F.expr(" + ".join(terms)) + model.intercept


def _fit_repurchase_probability(train_df: DataFrame) -> Column:
    """Fit a logistic regression and return its probability, or the smoothed base rate if a class is missing."""
    num_positives, num_examples = train_df.selectExpr(
        "count_if(repurchased)", "count(*)"
    ).first()
    if num_positives in (0, num_examples):
        return F.lit((num_positives + 0.5) / (num_examples + 1))
    model = LogisticRegression(regParam=_RIDGE / num_examples, tol=1e-5).fit(
        _to_labeled_features(train_df, "double(repurchased)")
    )
    return 1 / (1 + F.exp(-_linear_score(model)))


def _fit_log_spend(train_df: DataFrame) -> Column:
    """Fit ln(1 + spend) given a repurchase and return the prediction, clipped between 0 and the largest label."""
    examples = _to_labeled_features(
        train_df.filter("repurchased"), "log1p(greatest(actual_spend, 0))"
    )
    num_examples, min_label, max_label = examples.selectExpr(
        "count(*)", "min(label)", "max(label)"
    ).first()
    if min_label == max_label:
        return F.lit(max_label or 0.0)
    model = LinearRegression(regParam=_RIDGE / num_examples, solver="normal").fit(
        examples
    )
    return F.least(F.greatest(_linear_score(model), F.lit(0.0)), F.lit(max_label))


def predict_repurchase(orders: DataFrame, cutoff: date, horizon_days: int) -> DataFrame:
    """Return each buyer's ``probability`` of placing a valid order within the horizon, and the actual outcome."""
    train_df, test_df = _build_train_and_test_sets(orders, cutoff, horizon_days)
    return test_df.select(
        "customer_id",
        *MEASURES,
        _fit_repurchase_probability(train_df).alias("probability"),
        "repurchased",
    )


def predict_spend(orders: DataFrame, cutoff: date, horizon_days: int) -> DataFrame:
    """Return each buyer's ``predicted_spend`` and ``actual_spend`` within the horizon.

    Most buyers spend nothing, so repurchase probability and spend given a repurchase are modelled
    separately. They are combined on the log scale, so the prediction is a typical amount for the buyer,
    and the predictions sum to less than the expected revenue.
    """
    train_df, test_df = _build_train_and_test_sets(orders, cutoff, horizon_days)
    probability, log_spend = run_concurrently(
        orders.sparkSession,
        lambda: _fit_repurchase_probability(train_df),
        lambda: _fit_log_spend(train_df),
    )
    predicted_spend = F.expm1(probability * log_spend)
    return test_df.select(
        "customer_id",
        *MEASURES,
        predicted_spend.alias("predicted_spend"),
        "actual_spend",
    )
