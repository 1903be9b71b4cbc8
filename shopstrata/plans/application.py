"""End-to-end run of the application as of the end of January."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstrata.jobs.application import run_all_stages
from shopstrata.plans.year_end import JANUARY_END
from shopstrata.sources.shop import Export
from shopstrata.sources.warehouse import Warehouse

_SECOND_DELIVERY_FROM = datetime(2025, 12, 16, tzinfo=UTC)


def shop_end_to_end_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the tables, ingest two lookup response batches, then run reports, enrichment, scoring and the dashboard."""
    export = Export(spark, data_dir)
    is_first_batch = (F.col("fetched_at") < _SECOND_DELIVERY_FROM).eqNullSafe(True)
    response_batches = {
        "first": export.lookup_responses.filter(is_first_batch),
        "second": export.lookup_responses.filter(~is_first_batch),
    }
    return run_all_stages(
        export, Warehouse(spark, output_dir), JANUARY_END, response_batches
    )
