"""DuckDB SQL queries that reproduce the results of :mod:`shopstrata.plans.upkeep`."""

from shopstrata.plans import shared_sql as sql
from shopstrata.plans.loads_sql import WITH_BUILT_TABLES

ORDER_TOTALS = f"""
SELECT order_id, customer_id, order_date, total_amount, status, total_amount - charged AS correction
FROM {sql.recompute_order_totals()}
"""

ORDER_CHANGES_MERGE = f"SELECT * FROM {sql.MERGED_ORDERS}"

_POST_MERGE_COLUMNS = ", ".join(
    f"CASE c.outcome WHEN 'applied' THEN c.{column} WHEN 'deleted' THEN NULL ELSE o.{column} END AS {column}"
    for column in ("customer_id", "order_date", "total_amount", "status")
)

SHOP_DATABASE_UPDATE = f"""
{WITH_BUILT_TABLES}, judged AS (
    SELECT *, CASE WHEN op = 'delete' THEN 'deleted'
                   WHEN customer_id IN (SELECT customer_id FROM built_customers)
                        AND total_amount BETWEEN 0 AND 99999999.99
                        AND status IN ('pending', 'shipped', 'delivered', 'cancelled') THEN 'applied'
                   ELSE 'refused' END AS outcome
    FROM {sql.LATEST_CHANGES}
)
SELECT order_id, coalesce(c.outcome, 'untouched') AS outcome,
       {_POST_MERGE_COLUMNS}, if(op = 'delete', 0, coalesce(o.line_count, 0)) AS line_count
FROM built_orders o FULL JOIN judged c USING (order_id)
"""

CASCADE_DELETE = f"""
SELECT * FROM (
    SELECT 'shop_orders' AS table_name, order_id AS row_key, order_id FROM shop_orders
    UNION ALL
    SELECT 'shop_order_lines', line_id, order_id FROM shop_order_lines
)
WHERE order_id NOT IN (SELECT order_id FROM {sql.LATEST_CHANGES} WHERE op = 'delete')
"""

RESTRICTED_DELETE = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, p.{key} AS row_key, count(c.{key}) AS children, children = 0 AS deleted
    FROM {table} p LEFT JOIN {child_table} c ON c.{key} = p.{key} WHERE {predicate} GROUP BY p.{key}
    """
    for table, key, child_table, predicate in (
        (
            "shop_customers",
            "customer_id",
            "shop_orders",
            "signup_date < DATE '2023-01-01'",
        ),
        ("shop_products", "product_id", "shop_order_lines", "stock = 0"),
        ("shop_categories", "category_id", "shop_products", "true"),
    )
)


def _is_duplicate(table: str, column: str) -> str:
    return f"{sql.normalize_text(column)} IN (SELECT {sql.normalize_text(column)} FROM {table} GROUP BY 1 HAVING count(*) > 1)"


STORED_TABLES_AUDIT = " UNION ALL ".join(
    f"SELECT '{rule}' AS rule, count(*) AS checked_rows, count(*) FILTER ({is_violation}) AS violations FROM {table}"
    for rule, table, is_violation in (
        ("customer_email", "shop_customers", _is_duplicate("shop_customers", "email")),
        (
            "category_name",
            "shop_categories",
            _is_duplicate("shop_categories", "category_name"),
        ),
        (
            "product_category",
            "shop_products",
            "category_id NOT IN (SELECT category_id FROM shop_categories)",
        ),
        (
            "order_customer",
            "shop_orders",
            "customer_id NOT IN (SELECT customer_id FROM shop_customers)",
        ),
        (
            "line_order",
            "shop_order_lines",
            "order_id NOT IN (SELECT order_id FROM shop_orders)",
        ),
        (
            "line_product",
            "shop_order_lines",
            "product_id NOT IN (SELECT product_id FROM shop_products)",
        ),
        ("order_without_lines", sql.recompute_order_totals(), "line_count = 0"),
        ("order_total", sql.recompute_order_totals(), "total_amount <> charged"),
    )
)

RFM_INCREMENTAL_REFRESH = f"""
SELECT customer_id, n.last_order_date, coalesce(n.frequency, 0) AS frequency, coalesce(n.monetary, 0) AS monetary,
       coalesce(n.frequency, 0) - coalesce(o.frequency, 0) AS frequency_change,
       coalesce(n.monetary, 0) - coalesce(o.monetary, 0) AS monetary_change
FROM {sql.measures("2026-01-31", sql.MERGED_ORDERS)} n FULL JOIN {sql.measures("2026-01-31")} o USING (customer_id)
WHERE n.last_order_date IS DISTINCT FROM o.last_order_date OR frequency_change <> 0 OR monetary_change <> 0
"""

CUSTOMER_ERASURE = f"""
WITH judged AS (
    SELECT *, coalesce(signup_date < DATE '2024-01-01', false) AND NOT EXISTS (
        SELECT 1 FROM shop_orders o WHERE o.customer_id = c.customer_id AND order_date >= DATE '2024-01-01'
    ) AS erased
    FROM shop_customers c
),
scored AS (SELECT customer_id, count(*) AS dates, sum(rfm_score) AS points FROM {sql.DASHBOARD_HISTORY} GROUP BY 1)
SELECT customer_id, if(erased, '', last_name) AS last_name, if(erased, '', first_name) AS first_name,
       if(erased, customer_id || '@erased.invalid', email) AS email, if(erased, NULL, phone) AS phone, city,
       if(erased, NULL, postal_code) AS postal_code, signup_date, erased,
       if(erased, 0, coalesce(dates, 0)) AS history_rows, if(erased, 0, coalesce(points, 0)) AS history_score
FROM judged LEFT JOIN scored USING (customer_id)
"""
