"""Fetch responses from the external product search service for use in enrichment."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstrata.operators.enrichment import find_pending_lookups
from shopstrata.operators.sales import build_product_catalog
from shopstrata.session import materialise
from shopstrata.sources.answers import union_lookup_responses
from shopstrata.sources.product_search import ProductSearch
from shopstrata.sources.shop import Shop
from shopstrata.sources.warehouse import Warehouse
from shopstrata.tables import LOOKUP_RESPONSES


def ingest_search_responses(
    shop: Shop,
    warehouse: Warehouse,
    client: ProductSearch,
    seconds_per_commit: float = 900,
    answers: Shop | None = None,
) -> DataFrame:
    """Fetch and store one response for each product search term that has no successful response yet.

    Existing responses are read from both the warehouse and ``answers``, which defaults to ``shop``.

    Requests are slow, so terms are hash-partitioned into batches that are committed separately, each with
    about ``seconds_per_commit`` of rate-limit delay. Failures are stored too. The next run retries those
    terms, along with any left over from an interrupted run. Returns the new responses.
    """
    existing_responses = union_lookup_responses(warehouse.current(), answers or shop)
    pending_lookups = find_pending_lookups(
        build_product_catalog(shop.products, shop.categories), existing_responses
    )
    pending_terms = materialise(pending_lookups.select("search_term"), "terms")
    total_delay_seconds = pending_terms.count() * client.pause / client.connections
    num_batches = max(math.ceil(total_delay_seconds / seconds_per_commit), 1)

    part_names = []
    for batch_index in range(num_batches):
        with warehouse.change() as txn:
            part_names.append(f"fetch-{txn.number + 1}")
            batch_terms = pending_terms.filter(
                F.pmod(F.xxhash64("search_term"), F.lit(num_batches)) == batch_index
            )
            txn.put(LOOKUP_RESPONSES, client.answers(batch_terms), part_names[-1])
    return warehouse.read(LOOKUP_RESPONSES, part_names)
