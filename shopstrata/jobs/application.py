"""End-to-end pipeline: build the database, then run reporting, enrichment, scoring and the dashboard refresh."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstrata.functions.money import cents, total
from shopstrata.jobs import dashboard, loads, reporting, scoring
from shopstrata.operators.joins import union_with_label
from shopstrata.sources.history import read_history
from shopstrata.sources.shop import Export
from shopstrata.sources.warehouse import Warehouse
from shopstrata.tables import LOOKUP_RESPONSES


def run_all_stages(
    export: Export,
    warehouse: Warehouse,
    as_of: date,
    response_batches: Mapping[str, DataFrame],
) -> DataFrame:
    """Run all stages for the ``as_of`` date and return control totals for their output.

    ``response_batches`` maps delivery names to search responses. Only the build stage reads the export.
    Every stage overwrites the output of earlier attempts, so an interrupted run can simply be restarted.
    """
    loads.build_database(warehouse, export, export.batches(), f"{as_of:%Y-%m}")
    for delivery_name, responses in response_batches.items():
        with warehouse.change() as txn:
            txn.put(LOOKUP_RESPONSES, responses, delivery_name)

    version = warehouse.current()
    reports = reporting.publish_reports(version, warehouse, as_of)
    products = scoring.run_scoring(version, warehouse, as_of).products
    stage_totals = {
        "reports": reporting.control_totals(reports),
        "enrichment": _summarise_grade_coverage(products),
        "scores": read_history(warehouse)
        .groupBy("segment")
        .agg(F.count("*"), total(cents("monetary"))),
        "dashboard": dashboard.control_totals(dashboard.refresh_dashboard(warehouse)),
    }
    return union_with_label(
        "stage",
        {
            stage: df.toDF("item", "row_count", "amount")
            for stage, df in stage_totals.items()
        },
    )


def _summarise_grade_coverage(products: DataFrame) -> DataFrame:
    """Count products with and without a nutrition grade, and sum the search hits for each group."""
    structs_sql = ", ".join(
        f"struct('{label}' item, count_if({condition}) products, "
        f"cast(zeroifnull(sum(match_count) FILTER (WHERE {condition})) AS decimal(18,2)) hits)"
        for label, condition in {
            "graded": "nutri_grade IS NOT NULL",
            "ungraded": "nutri_grade IS NULL",
        }.items()
    )
    return products.selectExpr(f"array({structs_sql}) kinds").selectExpr(
        "inline(kinds)"
    )
