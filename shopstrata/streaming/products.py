"""Streaming job that enriches products from incoming search responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopstrata.operators.enrichment import (
    flatten_responses,
    join_by_term,
    get_latest_per_term,
)
from shopstrata.session import materialise
from shopstrata.sources.warehouse import Transaction, Warehouse
from shopstrata.streaming.sink import IncrementalTable, deduplicate_stream, follow
from shopstrata.tables import COUNT, ID, TIMESTAMP, TEXT, Field, Table

PRODUCT_FINDINGS = IncrementalTable(
    Table(
        "product_findings",
        Field("product_id", ID),
        Field("responses", COUNT),
        Field("fetched_at", TIMESTAMP, required=False),
        Field("response_id", ID, required=False),
        Field("nutri_grade", TEXT, required=False),
        Field("eco_grade", TEXT, required=False),
        Field("match_count", COUNT, required=False),
    ),
    keys=("product_id",),
    newest_by=("fetched_at", "response_id"),
    summed=("responses",),
)


def start_product_findings_stream(
    responses: DataFrame,
    products: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain ``PRODUCT_FINDINGS`` with every product and the latest response for its search term.

    Response bodies are not kept in the state, and each batch writes only the products matching its terms.
    """
    if not PRODUCT_FINDINGS.exists(warehouse.current()):
        seed_df = products.selectExpr("product_id", "0L responses", "0L match_count")
        with warehouse.change() as seed_txn:
            PRODUCT_FINDINGS.seed(seed_txn, seed_df.to(PRODUCT_FINDINGS.table.schema))

    def write_batch(txn: Transaction, batch_df: DataFrame, batch_id: int) -> None:
        latest_per_term = materialise(
            get_latest_per_term(batch_df, F.count("*").alias("responses")), "terms"
        )
        PRODUCT_FINDINGS.upsert(
            txn, join_by_term(products, latest_per_term, "inner"), batch_id
        )

    return follow(
        deduplicate_stream(flatten_responses(responses)),
        warehouse,
        "product_findings",
        write_batch,
        every,
    )
