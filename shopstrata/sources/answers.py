"""Combine product search API responses from all available sources."""

import logging

from pyspark.sql import DataFrame

from shopstrata.operators.joins import union_all
from shopstrata.sources.shop import Shop
from shopstrata.sources.warehouse import WarehouseVersion
from shopstrata.tables import LOOKUP_RESPONSES


def union_lookup_responses(version: WarehouseVersion, shop: Shop) -> DataFrame:
    """Union the lookup responses from the warehouse and the shop source. Log a warning if neither has the table."""
    sources = (
        [version] if getattr(shop, "root", None) == version.root else [version, shop]
    )
    if response_dfs := [
        source.lookup_responses for source in sources if source.has(LOOKUP_RESPONSES)
    ]:
        return union_all(response_dfs)
    logging.getLogger(__name__).warning(
        "No search answers were landed or delivered, so no product has grades yet."
    )
    return version.empty(LOOKUP_RESPONSES)
