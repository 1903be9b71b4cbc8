"""Daily RFM scoring, historical backfills, and backtests of stored scores against subsequent orders."""

import hashlib
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date
from typing import TextIO

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from shopstrata.operators import rfm
from shopstrata.operators.activity import backtest_scores
from shopstrata.operators.enrichment import enriched_products
from shopstrata.operators.sales import build_product_catalog
from shopstrata.session import run_concurrently
from shopstrata.sources.answers import union_lookup_responses
from shopstrata.sources.history import stage_scores, list_snapshot_dates
from shopstrata.sources.shop import Shop
from shopstrata.sources.warehouse import Transaction, Warehouse
from shopstrata.tables import DATE, RFM_SNAPSHOTS, Field, Table

ENRICHED_PRODUCTS = "enriched_products"

# Dates committed by an unfinished backfill. The table's only part is named after the backfill id and its last commit.
_BACKFILL_PROGRESS = Table("backfill_progress", Field("snapshot_date", DATE))


@dataclass(frozen=True)
class ScoringRun:
    """Outputs and write metrics of a scoring run. The product fields are None if enrichment was disabled."""

    scores: DataFrame
    valid_orders: int
    scored_customers: int
    products: DataFrame | None = None
    enriched_products: int | None = None
    graded_products: int | None = None

    def counts(self) -> dict[str, int | None]:
        names = (
            "valid_orders",
            "enriched_products",
            "graded_products",
            "scored_customers",
        )
        return {name: getattr(self, name) for name in names}

    def summary(self) -> DataFrame:
        """Return the run's order, product and customer counts as a single row, without reading any table."""
        count_columns = (
            F.lit(count).cast("long").alias(name)
            for name, count in self.counts().items()
        )
        single_row = self.scores.sparkSession.range(1, numPartitions=1)
        return single_row.select(
            F.lit(self.products is not None).alias("enrich"), *count_columns
        )

    def preview(self, count: int = 10) -> DataFrame:
        """Return the first ``count`` scored customers, ordered by id."""
        return self.scores.drop("snapshot_date").orderBy("customer_id").limit(count)

    def report(self) -> str:
        """Format the summary and the preview as text."""
        preview = self.preview()
        counts = {"enrich": self.products is not None, **self.counts()}
        table_lines = (
            " ".join(f"{value!s:>12}" for value in row)
            for row in (preview.columns, *preview.collect())
        )
        return "\n".join(
            [
                ", ".join(f"{name}: {count}" for name, count in counts.items()),
                *table_lines,
            ]
        )


def stage_scoring_run(
    shop: Shop,
    txn: Transaction,
    snapshot_date: date,
    enrich: bool,
    lookup_source: Shop | None = None,
    guard: bool = False,
) -> ScoringRun:
    """Stage a scoring run in ``txn``. Its writes are not visible until the transaction commits."""

    def score_customers() -> dict:
        scores = rfm.build_snapshot(shop.orders, snapshot_date)
        return {
            "scores": scores,
            **stage_scores(txn, scores, shop.customers if guard else None).get,
        }

    def enrich_products() -> dict:
        responses = union_lookup_responses(txn, lookup_source or shop)
        products = enriched_products(
            build_product_catalog(shop.products, shop.categories), responses
        )
        table = Table.from_schema(ENRICHED_PRODUCTS, products.schema)
        observation = Observation()
        metrics = F.expr("count(*) enriched_products"), F.expr(
            "count(nutri_grade) graded_products"
        )
        txn.replace({table: products.observe(observation, *metrics)})
        return {"products": txn.read(table), **observation.get}

    scored, enriched = (
        run_concurrently(shop.spark, score_customers, enrich_products)
        if enrich
        else (score_customers(), {})
    )
    return ScoringRun(**scored, **enriched)


def run_scoring(
    shop: Shop,
    warehouse: Warehouse,
    snapshot_date: date | None = None,
    enrich: bool = True,
    report_to: TextIO | None = None,
    lookup_source: Shop | None = None,
    guard: bool = False,
) -> ScoringRun:
    """Score all buyers as of ``snapshot_date`` (today by default) and upsert the scores into the history.

    With ``enrich``, the enriched products are written in the same commit; they never affect the
    scores. Each search term uses its latest lookup response from either the warehouse or
    ``lookup_source`` (``shop`` by default). Without ``enrich``, no product or lookup data is read.

    With ``guard``, an unknown customer or an oversized amount raises ``RefusedScores`` and nothing
    is committed. The run's report is printed to ``report_to``, if given.
    """
    with warehouse.change() as txn:
        run = stage_scoring_run(
            shop, txn, snapshot_date or date.today(), enrich, lookup_source, guard
        )
    if report_to:
        print(run.report(), file=report_to)
    return run


def backfill_history(
    orders: DataFrame,
    warehouse: Warehouse,
    dates: Iterable[date],
    dates_per_commit: int = 12,
) -> list[date]:
    """Upsert point-in-time scores for each date, and return the dates scored by this call.

    Dates are scored and committed in batches that share one scan of the orders, so an interrupted run
    loses at most one batch. A rerun skips the committed batches, but only if it has the same dates and
    order files and nothing else has modified the warehouse since.
    """
    dates = sorted(set(dates))
    backfill_id = hashlib.sha256(
        repr((dates, sorted(orders.inputFiles()))).encode()
    ).hexdigest()
    version = warehouse.current()
    completed_dates = [
        day
        for (day,) in version.read(
            _BACKFILL_PROGRESS, [f"{backfill_id}-{version.number}"]
        ).collect()
    ]
    for start in range(len(completed_dates), len(dates), dates_per_commit):
        stop = start + dates_per_commit
        with warehouse.change() as txn:
            stage_scores(txn, rfm.build_snapshots(orders, dates[start:stop]))
            txn.drop(_BACKFILL_PROGRESS)
            if stop < len(dates):
                progress = txn.spark.range(1).select(
                    F.explode(F.lit(dates[:stop])).alias("snapshot_date")
                )
                txn.put(_BACKFILL_PROGRESS, progress, f"{backfill_id}-{txn.number + 1}")
    return dates[len(completed_dates) :]


def backtest_history(
    warehouse: Warehouse, orders: DataFrame, as_of: date, horizon: int = 90
) -> DataFrame:
    """Run :func:`backtest_scores` on every stored snapshot dated at least ``horizon`` days before ``as_of``."""
    dates = [
        day for day in list_snapshot_dates(warehouse) if (as_of - day).days >= horizon
    ]
    return backtest_scores(
        warehouse.read(RFM_SNAPSHOTS, [day.isoformat() for day in dates]),
        orders,
        dates,
        horizon,
    )
