"""DuckDB SQL queries that reproduce the final results of :mod:`shopstrata.plans.streams`."""

from shopstrata.plans import loads_sql
from shopstrata.plans import shared_sql as sql
from shopstrata.plans.enrichment_sql import LATEST_RESPONSES, PRODUCT_TERMS

STREAM_RFM_METRICS = (
    f"SELECT * EXCLUDE (snapshot_date) FROM {sql.measures('2025-12-31')}"
)

STREAM_RFM_SNAPSHOT = f"SELECT * FROM {sql.snapshot('2026-01-31', sql.MERGED_ORDERS)}"

STREAM_ORDER_STATE = f"""
SELECT order_id, customer_id, order_date, total_amount, status, change_id AS last_change_id,
       op = 'delete' AS deleted, changes
FROM {sql.LATEST_CHANGES}
JOIN (SELECT order_id, count(DISTINCT change_id) AS changes FROM order_changes GROUP BY 1) USING (order_id)
"""

STREAM_ORDER_ACTIVITY = """
SELECT make_timestamp(epoch_us(changed_at) // 3600000000 * 3600000000) AS hour_start, count(*) AS changes,
       count(*) FILTER (op = 'insert') AS inserts, count(*) FILTER (op = 'delete') AS deletes,
       count(*) FILTER (op = 'update' AND status = 'cancelled') AS cancellations,
       coalesce(sum(total_amount) FILTER (op = 'insert'), 0) AS inserted_amount,
       count(*) FILTER (epoch_us(received_at) - epoch_us(changed_at) > 3600000000) AS late_changes
FROM (SELECT DISTINCT * FROM order_changes)
GROUP BY 1
"""

STREAM_ORDER_TOTALS = f"SELECT order_id, customer_id, status, line_count, total_amount FROM {sql.recompute_order_totals()}"

STREAM_CITY_SALES = f"""
SELECT city, category_id, category_name, sum(quantity) AS units_sold, sum({sql.LINE_AMOUNT}) AS revenue
FROM shop_order_lines
JOIN {sql.VALID_ORDERS_TABLE} USING (order_id)
JOIN (
    SELECT customer_id, min(c.city) OVER (PARTITION BY {sql.normalize_text("c.city")}) AS city FROM shop_customers c
) USING (customer_id)
JOIN shop_products USING (product_id)
JOIN shop_categories USING (category_id)
GROUP BY 1, 2, 3
"""

_ORDERS_VALIDATED_SINGLY = f"""(
    SELECT *, coalesce(fault, if(order_id IN (SELECT order_id FROM shop_orders), 'unique', NULL)) AS reason
    FROM {loads_sql.screened("orders")}
)"""

STREAM_ORDER_QUARANTINE = loads_sql.outcome(
    _ORDERS_VALIDATED_SINGLY,
    "order_id",
    "customer_id",
    "order_date",
    "total_amount",
    "status",
)

STREAM_PRODUCT_ENRICHMENT = f"""
SELECT product_id, coalesce(attempts, 0) AS responses, response_id, nutri_grade, eco_grade,
       if(response_id IS NULL, 0, match_count) AS match_count
FROM {PRODUCT_TERMS} LEFT JOIN {LATEST_RESPONSES} USING (search_term)
"""
