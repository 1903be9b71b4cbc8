"""Publish the datasets for the segment dashboard."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from shopstrata.operators import exploration
from shopstrata.operators.joins import union_with_label
from shopstrata.sources.history import read_history
from shopstrata.sources.warehouse import Warehouse

# The SQL expression summed to compute each chart's control total.
_CONTROL_TOTALS = {
    "rfm_points": "monetary",
    "segment_counts": "customers",
    "monetary_histogram": "customers",
    "rf_heatmap": "size(array_compact(array(f1, f2, f3, f4, f5)))",
}


def refresh_dashboard(
    warehouse: Warehouse,
    segments: Sequence[str] = (),
    recency_range: Sequence[int] = (),
) -> dict[str, DataFrame]:
    """Publish filter options for the full history and four chart datasets for the filtered rows.

    All five are computed from the same version of the history and published atomically. They are empty
    before the first scoring run. Returns the stored datasets.
    """
    history = read_history(warehouse)
    filtered_history = exploration.Selection(segments, recency_range).apply(history)
    return warehouse.publish(
        {
            "filter_domains": exploration.get_filter_options(history),
            "rfm_points": exploration.points(filtered_history),
            "segment_counts": exploration.segment_counts(filtered_history),
            "monetary_histogram": exploration.monetary_histogram(filtered_history),
            "rf_heatmap": exploration.rf_heatmap(filtered_history),
        }
    )


def control_totals(published: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``row_count`` and control ``total`` for each published chart ``dataset``."""

    def compute_totals(chart: str) -> DataFrame:
        total_sql = f"cast(zeroifnull(sum({_CONTROL_TOTALS[chart]})) AS decimal(18,2))"
        return published[chart].selectExpr("count(*) row_count", f"{total_sql} total")

    return union_with_label(
        "dataset", {chart: compute_totals(chart) for chart in _CONTROL_TOTALS}
    )
