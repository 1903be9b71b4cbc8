"""DuckDB reference queries for :mod:`shopstrata.plans.reports`."""

from shopstrata.plans import shared_sql as sql
from shopstrata.plans.scores_sql import RFM_SCORES_NTILE

_BUYER_MEASURES = sql.measures("2025-12-31")

VALID_ORDERS = f"SELECT customer_id, order_date, total_amount, status FROM {sql.VALID_ORDERS_TABLE}"

PRODUCT_CATALOG = """
SELECT product_id, product_name, brand, price, category_name FROM shop_products JOIN shop_categories USING (category_id)
"""

LARGE_DELIVERED_ORDERS = """
SELECT order_id, customer_id, last_name, first_name, order_date, total_amount, status
FROM shop_orders JOIN shop_customers USING (customer_id)
WHERE status = 'delivered' AND total_amount > 50
ORDER BY order_date DESC, order_id
"""

TOP_CUSTOMERS = f"""
SELECT customer_id, last_name, first_name, city, frequency AS order_count, monetary AS revenue
FROM {_BUYER_MEASURES} JOIN shop_customers USING (customer_id)
ORDER BY revenue DESC, customer_id
LIMIT 10
"""

# DuckDB divides decimals in floating point, so round the average order value using integer cents.
REPEAT_CUSTOMERS = f"""
SELECT customer_id, last_name, first_name, frequency AS order_count,
       sign(monetary) * (((200 * abs(monetary))::BIGINT + frequency) // (2 * frequency)) * 0.01 AS avg_basket,
       monetary AS revenue
FROM {_BUYER_MEASURES} JOIN shop_customers USING (customer_id)
WHERE frequency > 3
ORDER BY avg_basket DESC, customer_id
"""

PRODUCT_SALES_BY_CITY = f"""
SELECT min(city) AS city, product_name, category_name, sum(quantity) AS units_sold, sum({sql.LINE_AMOUNT}) AS revenue
FROM shop_order_lines
JOIN {sql.VALID_ORDERS_TABLE} USING (order_id)
JOIN (SELECT *, {sql.normalize_text("city")} AS city_key FROM shop_customers) USING (customer_id)
JOIN shop_products USING (product_id)
JOIN shop_categories USING (category_id)
GROUP BY city_key, product_id, product_name, category_name
ORDER BY city_key, revenue DESC, product_id
"""

RFM_METRICS = f"""
SELECT customer_id, last_name, first_name, email, recency,
       coalesce(frequency, 0) AS frequency, coalesce(monetary, 0) AS monetary
FROM shop_customers LEFT JOIN {_BUYER_MEASURES} USING (customer_id)
ORDER BY 7 DESC, customer_id
"""

ABOVE_AVERAGE_CUSTOMERS = f"""
WITH buyers AS {_BUYER_MEASURES}
SELECT customer_id, last_name, first_name, city, monetary AS revenue
FROM buyers JOIN shop_customers USING (customer_id)
WHERE monetary * (SELECT count(*) FROM buyers) > (SELECT sum(monetary) FROM buyers)
ORDER BY revenue DESC, customer_id
"""

SALES_REPORTS_PUBLISH = " UNION ALL ".join(
    f"SELECT '{name}' AS report, count(*) AS row_count, coalesce(sum({amount_column}), 0) AS amount FROM ({query})"
    for name, query, amount_column in (
        ("large_delivered_orders", LARGE_DELIVERED_ORDERS, "total_amount"),
        ("top_customers", TOP_CUSTOMERS, "revenue"),
        ("repeat_customers", REPEAT_CUSTOMERS, "revenue"),
        ("product_sales_by_city", PRODUCT_SALES_BY_CITY, "revenue"),
        ("rfm_metrics", RFM_METRICS, "monetary"),
        ("above_average_customers", ABOVE_AVERAGE_CUSTOMERS, "revenue"),
        ("rfm_scores_ntile", RFM_SCORES_NTILE, "monetary"),
    )
)
