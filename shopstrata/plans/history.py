"""RFM scoring runs and the snapshot history they populate."""

import sys
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstrata.functions.money import cents, total
from shopstrata.jobs.scoring import (
    backfill_history,
    backtest_history,
    run_scoring,
    stage_scoring_run,
)
from shopstrata.operators import rfm
from shopstrata.operators.checks import score_violations
from shopstrata.operators.joins import union_with_label, union_all
from shopstrata.operators.maintenance import merge_order_changes
from shopstrata.plans.year_end import (
    DASHBOARD_DATES,
    JANUARY_END,
    MONTH_ENDS,
    NOVEMBER_END,
    YEAR_END,
)
from shopstrata.session import run_concurrently
from shopstrata.sources.history import RefusedScores, read_history, upsert_scores
from shopstrata.sources.shop import Export
from shopstrata.sources.warehouse import Warehouse


def rfm_scoring_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the daily job for the last two days of the year, rerun the final day, and return the history."""
    shop = Export(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    for run_date in (YEAR_END - timedelta(days=1), YEAR_END, YEAR_END):
        run_scoring(shop, warehouse, run_date, report_to=sys.stderr)
    return read_history(warehouse)


def rfm_run_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the daily job with and without enrichment, and return both run summaries."""
    shop = Export(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    return union_all(
        run_scoring(shop, warehouse, YEAR_END, enrich).summary()
        for enrich in (True, False)
    )


def rfm_run_restart(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Simulate a run that stops before committing, and summarise the visible history before and after the restart."""
    shop = Export(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    run_scoring(shop, warehouse, NOVEMBER_END, enrich=False)
    stage_scoring_run(shop, warehouse.change(), YEAR_END, enrich=False)
    history_before_restart = read_history(warehouse)

    run_scoring(shop, Warehouse(spark, warehouse.root), YEAR_END, enrich=False)
    return (
        union_with_label(
            "phase",
            {"stopped": history_before_restart, "restarted": read_history(warehouse)},
        )
        .groupBy("phase", "snapshot_date", "segment")
        .agg(
            F.count("*").alias("customers"), total(cents("monetary")).alias("monetary")
        )
    )


def rfm_snapshot_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the December and January scores, then upsert January again with its order changes applied."""
    shop = Export(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    batches = run_concurrently(
        spark,
        lambda: rfm.build_snapshot(shop.orders, YEAR_END),
        lambda: rfm.build_snapshot(shop.orders, JANUARY_END),
        lambda: rfm.build_snapshot(
            merge_order_changes(shop.orders, shop.order_changes), JANUARY_END
        ),
    )
    for scores in batches:
        upsert_scores(warehouse, scores)
    return read_history(warehouse)


def rfm_history_backfill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill the history with scores as of each month end of the year."""
    warehouse = Warehouse(spark, output_dir)
    backfill_history(Export(spark, data_dir).orders, warehouse, MONTH_ENDS)
    return read_history(warehouse)


def rfm_backtest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill the year's month-end scores and count, per score, the buyers who ordered again within 90 days."""
    orders = Export(spark, data_dir).orders
    warehouse = Warehouse(spark, output_dir)
    backfill_history(orders, warehouse, MONTH_ENDS)
    return backtest_history(warehouse, orders, YEAR_END)


def snapshot_read(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read the history before a backfill, then again afterwards, both in full and filtered to year end."""
    warehouse = Warehouse(spark, output_dir)
    initial_history = read_history(warehouse)
    backfill_history(Export(spark, data_dir).orders, warehouse, DASHBOARD_DATES)
    reads = {
        "before": initial_history,
        "all": read_history(warehouse),
        "one_date": read_history(warehouse, YEAR_END),
    }
    return union_with_label("request", reads)


def check_score_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the January scores that would violate the history table's full set of constraints."""
    shop = Export(spark, data_dir)
    return score_violations(
        rfm.build_snapshot(
            merge_order_changes(shop.orders, shop.order_changes), JANUARY_END
        ),
        shop.customers,
    )


def rfm_guarded_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Attempt three validated upserts of January's scores and return the outcome of each.

    The batches are the original scores, the scores after order changes, and the latter without invalid rows.
    """
    shop = Export(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    original_scores, updated_scores = run_concurrently(
        spark,
        lambda: rfm.build_snapshot(shop.orders, JANUARY_END),
        lambda: rfm.build_snapshot(
            merge_order_changes(shop.orders, shop.order_changes), JANUARY_END
        ),
    )
    outcomes = []

    def try_upsert(scores: DataFrame) -> DataFrame:
        try:
            upsert_scores(warehouse, scores, shop.customers)
            stored, violations = True, spark.range(0).selectExpr(
                "'' rule", "id row_key"
            )
        except RefusedScores as error:
            stored, violations = False, error.violations
        history_totals_sql = "struct(count(*) history_rows, zeroifnull(sum(monetary)) monetary, zeroifnull(sum(rfm_score)) score)"
        violation_counts = violations.selectExpr(
            "count_if(rule = 'foreign_key') unknown",
            "count_if(rule = 'width') oversized",
        )
        outcomes.append(
            violation_counts.withColumn(
                "history",
                read_history(warehouse).selectExpr(history_totals_sql).scalar(),
            ).select(
                F.lit(len(outcomes) + 1).alias("batch"),
                scores.selectExpr("count(*)").scalar().alias("batch_rows"),
                F.col("unknown").alias("unknown_customers"),
                F.col("oversized").alias("oversized_amounts"),
                F.lit(stored).alias("stored"),
                "history.history_rows",
                F.expr("cast(history.monetary AS decimal(18,2)) history_monetary"),
                F.col("history.score").alias("history_score"),
            )
        )
        return violations.selectExpr("row_key customer_id")

    try_upsert(original_scores)
    invalid_keys = try_upsert(updated_scores)
    try_upsert(updated_scores.join(invalid_keys, "customer_id", "left_anti"))
    return union_all(outcomes)
