"""Run a built-in query in an isolated Spark session and compare the result with its DuckDB reference SQL."""

import importlib
import importlib.util

from tests.support import NO_BROADCAST_CONFIG, assert_matches_sql, settings

ORDERED_QUERIES = {
    "large_delivered_orders",
    "top_customers",
    "repeat_customers",
    "product_sales_by_city",
    "rfm_metrics",
    "above_average_customers",
    "rfm_leaderboard",
    "segment_counts",
}

# The edge-case export exercises the shuffle joins used for large tables, in a time zone with a half-hour UTC offset.
EXPORT_CONFIGS = {
    "small_export": {},
    "awkward_export": {
        **NO_BROADCAST_CONFIG,
        "spark.sql.session.timeZone": "Asia/Kolkata",
    },
    "empty_export": {},
}


def get_reference_sql(query) -> str | None:
    """Return the SQL constant named after the query from its sibling ``_sql`` module, or None if absent."""
    module_name = f"{query.__module__}_sql"
    return importlib.util.find_spec(module_name) and getattr(
        importlib.import_module(module_name), query.__name__.upper(), None
    )


def compare(spark, query, export: str, session_settings: dict[str, str]) -> None:
    session = spark.newSession()
    with settings(session, session_settings):
        result_df = query(session, export)
        assert_matches_sql(
            result_df,
            get_reference_sql(query),
            export,
            ordered=query.__name__ in ORDERED_QUERIES,
        )
