"""DuckDB reference queries for :mod:`shopstrata.plans.scores`."""

from shopstrata.plans import shared_sql as sql
from shopstrata.plans.loads_sql import LOADED_CUSTOMERS

GLOBAL_RANK = f"""
SELECT line_id, amount, row_number() OVER (ORDER BY amount, line_id) AS line_rank
FROM (SELECT line_id, {sql.LINE_AMOUNT} AS amount FROM shop_order_lines)
"""

NTILE_SCORE = """
SELECT order_id, total_amount, ntile(5) OVER (ORDER BY total_amount, order_id) AS score, 6 - score AS reversed_score
FROM shop_orders
"""

QUANTILE_SCORE = f"""
SELECT *, {sql.interpolated_bucket("units_sold, product_id")} AS score,
       if(count(*) OVER () = 1, 1, 6 - score) AS reversed_score
FROM (
    SELECT product_id, coalesce(sum(quantity), 0) AS units_sold
    FROM shop_products
    LEFT JOIN (SELECT * FROM shop_order_lines JOIN {sql.VALID_ORDERS_TABLE} USING (order_id)) USING (product_id)
    GROUP BY product_id
)
"""

RFM_SCORES_QUANTILE = f"SELECT * FROM {sql.YEAR_END_SCORES}"


def _scored_customers(
    scoring_date: str, orders: str = "shop_orders", customers: str = "shop_customers"
) -> str:
    scores = f"""(
        SELECT *, 6 - ntile(5) OVER (ORDER BY recency, customer_id) AS r_score,
               ntile(5) OVER (ORDER BY frequency, customer_id) AS f_score,
               ntile(5) OVER (ORDER BY monetary, customer_id) AS m_score
        FROM {sql.measures(scoring_date, orders)} JOIN {customers} USING (customer_id)
    )"""
    customer_columns = "customer_id, last_name, first_name, email, city"
    return f"SELECT {customer_columns}, {sql.SCORE_COLUMNS} FROM {sql.with_segment(scores)}"


RFM_SCORES_NTILE = _scored_customers("2025-12-31")

RFM_LIVE_VIEW = f"""
SELECT 'opening' AS reading, * FROM ({RFM_SCORES_NTILE})
UNION ALL SELECT 'next_day', * FROM ({_scored_customers("2026-01-01")})
UNION ALL SELECT 'changed', * FROM ({_scored_customers("2026-01-31", sql.MERGED_ORDERS, LOADED_CUSTOMERS)})
"""

RFM_LEADERBOARD = f"""
SELECT row_number() OVER (ORDER BY rfm_score DESC, customer_id) AS position, * FROM ({RFM_SCORES_NTILE}) ORDER BY 1
"""

SEGMENT_SQL_FUNCTION = f"""
WITH scored AS ({RFM_SCORES_NTILE}),
labels AS (SELECT rfm_score, {sql.SEGMENT} AS segment FROM (SELECT unnest(list_append(range(17), NULL)) AS rfm_score))
SELECT *, (SELECT count(*) FROM scored WHERE scored.rfm_score = labels.rfm_score) AS customers,
       (SELECT count(*) FROM scored WHERE scored.segment = labels.segment) AS segment_customers
FROM labels
"""

RFM_RULE_COMPARISON = f"""
SELECT coalesce(n.segment, 'none') AS ntile_segment, q.segment AS quantile_segment, count(*) AS customers,
       count(*) FILTER (n.r_score <> q.r_score) AS r_differs,
       count(*) FILTER (n.f_score <> q.f_score) AS f_differs,
       count(*) FILTER (n.m_score <> q.m_score) AS m_differs
FROM {sql.YEAR_END_SCORES} q LEFT JOIN ({RFM_SCORES_NTILE}) n USING (customer_id)
GROUP BY 1, 2
"""

_CITY_BUYERS = f"""(
    SELECT *, {sql.normalize_text("city")} AS city_key FROM {sql.measures("2025-12-31")} JOIN shop_customers USING (customer_id)
)"""

RFM_SCORES_BY_CITY = f"""
SELECT customer_id, min(city) OVER town AS city, count(*) OVER town AS city_buyers, {sql.SCORE_COLUMNS}
FROM {sql.interpolated_scores(_CITY_BUYERS, "city_key")}
WINDOW town AS (PARTITION BY city_key)
"""

_CATEGORY_BUYERS = f"""(
    SELECT category_id, customer_id, DATE '2025-12-31' - max(order_date) AS recency,
           count(DISTINCT order_id) AS frequency, sum({sql.LINE_AMOUNT}) AS monetary
    FROM shop_order_lines JOIN shop_products USING (product_id) JOIN {sql.VALID_ORDERS_TABLE} USING (order_id)
    GROUP BY 1, 2
)"""

RFM_SCORES_BY_CATEGORY = (
    f"SELECT * FROM {sql.interpolated_scores(_CATEGORY_BUYERS, 'category_id')}"
)

RFM_FROM_ORDER_LINES = (
    f"SELECT * FROM {sql.snapshot('2025-12-31', sql.recompute_order_totals())}"
)

RFM_SCORE_RANGES = " UNION ALL ".join(
    f"""
    SELECT '{measure}' AS measure, {score_column} AS score, min({measure})::DECIMAL(18, 2) AS lowest,
           max({measure})::DECIMAL(18, 2) AS highest, count(*) AS buyers
    FROM {sql.YEAR_END_SCORES} GROUP BY {score_column}
    """
    for measure, score_column in (
        ("recency", "r_score"),
        ("frequency", "f_score"),
        ("monetary", "m_score"),
    )
)
