"""Dashboard datasets built from the November and December month-end score snapshots."""

from pyspark.sql import DataFrame, SparkSession

from shopstrata.functions.segments import BEST_SEGMENTS, LAPSED_SEGMENTS
from shopstrata.jobs.dashboard import control_totals, refresh_dashboard
from shopstrata.jobs.scoring import backfill_history
from shopstrata.operators import exploration, rfm
from shopstrata.operators.exploration import Selection
from shopstrata.operators.joins import union_with_label
from shopstrata.plans.year_end import DASHBOARD_DATES, YEAR_END
from shopstrata.sources.shop import Export
from shopstrata.sources.warehouse import Warehouse
from shopstrata.tables import RFM_SNAPSHOTS

SAVED_SELECTIONS = {
    "best": Selection(BEST_SEGMENTS),
    "recent": Selection(recency=(0, 30)),
    "lapsed": Selection(LAPSED_SEGMENTS, (90, 730)),
    "one_bound": Selection(["Potentiels"], (60,)),
    "nothing": Selection(recency=(30, 0)),
}


def _build_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.build_snapshots(Export(spark, data_dir).orders, DASHBOARD_DATES)


def filter_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the filter options for both a populated and an empty history."""
    histories = {
        "stored": _build_history(spark, data_dir),
        "empty": Export(spark, data_dir).empty(RFM_SNAPSHOTS),
    }
    return union_with_label(
        "history",
        {
            name: exploration.get_filter_options(history)
            for name, history in histories.items()
        },
    )


def segment_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history rows that match each saved selection."""
    return exploration.apply_selections(
        _build_history(spark, data_dir), SAVED_SELECTIONS
    )


def rfm_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scatter chart points for buyers who ordered within a year."""
    return exploration.points(
        Selection(recency=(0, 365)).apply(_build_history(spark, data_dir))
    )


def rfm_points_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 200 weighted points per segment, so the scatter chart can be rendered at any data volume."""
    return exploration.sample_points_by_segment(
        rfm.build_snapshot(Export(spark, data_dir).orders, YEAR_END)
    )


def segment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bar chart's segment sizes for buyers who ordered within two years."""
    return exploration.segment_counts(
        Selection(recency=(0, 730)).apply(_build_history(spark, data_dir))
    )


def monetary_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 30-bin histogram of spend for lapsed buyers."""
    return exploration.monetary_histogram(
        SAVED_SELECTIONS["lapsed"].apply(_build_history(spark, data_dir))
    )


def rf_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the heatmap of mean monetary score for buyers in the best segments who ordered within a year."""
    return exploration.rf_heatmap(
        Selection(BEST_SEGMENTS, (0, 365)).apply(_build_history(spark, data_dir))
    )


def dashboard_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill the history, publish the unfiltered dashboard, and return control totals for its charts."""
    warehouse = Warehouse(spark, output_dir)
    backfill_history(Export(spark, data_dir).orders, warehouse, DASHBOARD_DATES)
    return control_totals(refresh_dashboard(warehouse))
