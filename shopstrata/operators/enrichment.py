"""Enrich products with nutrition and eco grades from external product search API responses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstrata.functions.text import search_term
from shopstrata.operators.joins import get_latest_per_key, lookup_join, union_all
from shopstrata.operators.matching import find_best_matches
from shopstrata.session import materialise

GRADES = ("a", "b", "c", "d", "e")
ENRICHMENT_COLUMNS = ["nutri_grade", "eco_grade", "match_count"]

# Fields parsed from a response and its first hit. Variants preserve the JSON type, which
# distinguishes a missing count from a null one, and a numeric grade from a string.
RESPONSE_SCHEMA = "struct<count: variant>"
_GRADE_FIELDS = ("nutriscore_grade", "ecoscore_grade")
HIT_SCHEMA = ", ".join(f"{field} variant" for field in _GRADE_FIELDS)
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _strict_variant_cast(sql_type: str, variant_expr: str) -> str:
    return f"if(schema_of_variant({variant_expr}) = '{sql_type}', try_cast({variant_expr} AS {sql_type}), NULL)"


def flatten_responses(responses: DataFrame) -> DataFrame:
    """Replace each raw ``body`` with ``failed``, the first hit's two grades and ``match_count``.

    A response is marked as failed if its status is missing or an error, or if its body is not a single
    complete JSON object. Failed responses have null grades and a count of 0. Supports streaming DataFrames.
    """
    # Spark's parser stops after the first JSON value. To detect trailing content, wrap the body in a
    # two-element array that ends with a sentinel. The sentinel is the body's hash, so the body cannot forge it.
    wrapped_body = F.expr("""concat('[', body, ',{"count":', xxhash64(body), '}]')""")
    is_status_ok = F.expr("http_status NOT BETWEEN 400 AND 599")
    is_valid_json = "size(items) = 2 AND get(items, 0) IS NOT NULL AND try_cast(get(items, 1).count AS bigint) = xxhash64(body)"
    # If the first element is a string, it is returned unquoted and may look like an object. This requires an
    # escaped quote, so only check that the element really has the fields when the body contains a backslash.
    grade_exprs = (
        f"get_json_object(body, '$.products[0].{field}')" for field in _GRADE_FIELDS
    )
    is_invalid_hit = (
        f"contains(body, r'\\') AND coalesce({', '.join(grade_exprs)}) IS NULL"
    )
    first_hit = F.expr(
        f"if(failed OR {is_invalid_hit}, NULL, get_json_object(body, '$.products[0]'))"
    )
    is_count_missing = (
        "hits IS NULL AND NOT array_contains(json_object_keys(body), 'count')"
    )
    return (
        responses.withColumn(
            "items",
            F.from_json(
                F.when(is_status_ok, wrapped_body),
                f"array<{RESPONSE_SCHEMA}>",
                _STRICT_JSON,
            ),
        )
        .selectExpr(
            "*", f"({is_valid_json}) IS NOT TRUE failed", "get(items, 0).count hits"
        )
        .withColumn("hit", F.from_json(first_hit, HIT_SCHEMA, _STRICT_JSON))
        .selectExpr(
            *(column for column in responses.columns if column != "body"),
            "failed",
            f"{_strict_variant_cast('STRING', 'hit.nutriscore_grade')} nutri_grade",
            f"{_strict_variant_cast('STRING', 'hit.ecoscore_grade')} eco_grade",
            f"if(failed OR {is_count_missing}, 0, {_strict_variant_cast('BIGINT', 'hits')}) match_count",
        )
    )


def get_latest_per_term(
    flattened_responses: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Return the latest response for each search term, even if it failed after an earlier success."""
    return get_latest_per_key(
        flattened_responses, ["search_term"], ["fetched_at", "response_id"], *extra_aggs
    )


def get_latest_responses(responses: DataFrame) -> DataFrame:
    """Return the latest response for each search term, flattening first to avoid shuffling large bodies."""
    return get_latest_per_term(flatten_responses(responses))


def with_search_term(products: DataFrame) -> DataFrame:
    return products.withColumn("search_term", search_term())


def count_products_per_term(products: DataFrame) -> DataFrame:
    """Count the products that share each search term, and therefore a single lookup."""
    return (
        with_search_term(products)
        .groupBy("search_term")
        .agg(F.count("*").alias("products"))
    )


def join_by_term(
    products: DataFrame, term_lookup: DataFrame, how: str = "left"
) -> DataFrame:
    """Join products to ``term_lookup`` on their search term, handling skew from common terms."""
    return lookup_join(
        with_search_term(products),
        term_lookup,
        "search_term",
        how,
        spread_by="product_id",
    )


def enriched_products(catalog: DataFrame, responses: DataFrame) -> DataFrame:
    """Enrich each product from the latest response for its search term; ``match_count`` is 0 if there is none."""
    latest_responses = get_latest_responses(responses).select(
        "search_term", "response_id", *ENRICHMENT_COLUMNS
    )
    return (
        join_by_term(catalog, latest_responses)
        .withColumn("match_count", F.expr("if(response_id IS NULL, 0, match_count)"))
        .select(*catalog.columns, *ENRICHMENT_COLUMNS)
    )


def enrich_with_fallback(
    products: DataFrame, responses: DataFrame, catalog_entries: DataFrame
) -> DataFrame:
    """Enrich each product from its search response, falling back to the bulk catalogue.

    ``source`` is 'lookup', 'catalog' or 'none'. Only unresolved terms are matched against the catalogue.
    """
    successful_responses = (
        get_latest_responses(responses)
        .filter("NOT failed")
        .selectExpr("search_term", "'lookup' source", *ENRICHMENT_COLUMNS)
    )
    terms = materialise(
        count_products_per_term(products)
        .drop("products")
        .join(successful_responses, "search_term", "left"),
        "terms",
    )
    catalog_matches = find_best_matches(
        terms.filter("source IS NULL"), catalog_entries
    ).selectExpr(
        "search_term",
        "if(match_count > 0, 'catalog', 'none') source",
        *ENRICHMENT_COLUMNS,
    )
    enriched_terms = union_all([terms.filter("source IS NOT NULL"), catalog_matches])
    return join_by_term(products, enriched_terms, "inner").select(
        "product_id", "search_term", "source", *ENRICHMENT_COLUMNS
    )


def find_pending_lookups(products: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the search terms that were never looked up or whose latest lookup failed."""
    attempts = flatten_responses(responses).drop(*ENRICHMENT_COLUMNS).distinct()
    return (
        count_products_per_term(products)
        .join(
            get_latest_per_term(attempts, F.count("*").alias("attempts")),
            "search_term",
            "left",
        )
        .filter("failed IS NOT FALSE")
        .selectExpr(
            "search_term",
            "if(failed, 'failed', 'missing') reason",
            "products",
            "zeroifnull(attempts) attempts",
            "http_status last_status",
        )
    )


def valid_grade_or_null(grade_col: str) -> Column:
    """Return the value of ``grade_col`` if it is exactly one of 'a' to 'e', otherwise null (e.g. for 'unknown')."""
    return F.when(F.col(grade_col).isin(*GRADES), F.col(grade_col))
