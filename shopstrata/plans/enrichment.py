"""Product enrichment from lookup responses and the bulk catalogue."""

from pyspark.sql import DataFrame, SparkSession

from shopstrata.operators import enrichment, matching
from shopstrata.operators.sales import build_product_catalog
from shopstrata.sources.shop import Export


def product_search_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's search term and the number of products that share it."""
    products = Export(spark, data_dir).products
    with_term_counts = enrichment.join_by_term(
        products, enrichment.count_products_per_term(products)
    )
    return with_term_counts.selectExpr(
        "product_id", "search_term", "products products_sharing"
    )


def lookup_response_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the first match's grades and the match count from each raw lookup response."""
    flattened = enrichment.flatten_responses(Export(spark, data_dir).lookup_responses)
    return flattened.select(
        "response_id", "search_term", "failed", *enrichment.ENRICHMENT_COLUMNS
    ).distinct()


def product_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each catalogue product with the grades and match count from its latest lookup response."""
    shop = Export(spark, data_dir)
    return enrichment.enriched_products(
        build_product_catalog(shop.products, shop.categories), shop.lookup_responses
    )


def lookup_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the search terms that were never looked up or whose latest lookup failed."""
    shop = Export(spark, data_dir)
    return enrichment.find_pending_lookups(shop.products, shop.lookup_responses)


def catalog_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bulk catalogue entries containing all tokens of each search term, and select the best match."""
    shop = Export(spark, data_dir)
    return matching.find_best_matches(
        enrichment.count_products_per_term(shop.products), shop.external_catalog
    )


def catalog_fuzzy_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the bulk catalogue entries whose token Jaccard similarity to a search term is at least 0.7."""
    shop = Export(spark, data_dir)
    return matching.find_similar_entries(
        enrichment.count_products_per_term(shop.products), shop.external_catalog
    )


def catalog_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each product from its lookup response, falling back to the bulk catalogue if it is missing or failed."""
    shop = Export(spark, data_dir)
    return enrichment.enrich_with_fallback(
        shop.products, shop.lookup_responses, shop.external_catalog
    )
