"""DuckDB reference queries for :mod:`shopstrata.plans.marketing`."""

from shopstrata.plans import shared_sql as sql
from shopstrata.plans.enrichment_sql import PRODUCT_ENRICHMENT
from shopstrata.plans.history_sql import RFM_HISTORY_BACKFILL

SEGMENT_PROFILE = f"""
SELECT snapshot_date, segment, count(*) AS customers, sum(monetary) AS revenue,
       count(*) / sum(count(*)) OVER same_date AS customer_share,
       sum(monetary) / nullif(sum(sum(monetary)) OVER same_date, 0) AS revenue_share,
       avg(recency) AS mean_recency, avg(frequency) AS mean_frequency,
       list(monetary ORDER BY monetary)[(count(*) + 1) // 2] AS median_monetary
FROM {sql.DASHBOARD_HISTORY}
GROUP BY snapshot_date, segment
WINDOW same_date AS (PARTITION BY snapshot_date)
"""

SEGMENT_MIGRATION = f"""
WITH history AS MATERIALIZED ({RFM_HISTORY_BACKFILL})
SELECT later.snapshot_date, coalesce(earlier.segment, 'new') AS from_segment, later.segment AS to_segment,
       count(*) AS customers, sum(later.monetary - coalesce(earlier.monetary, 0)) AS monetary_change
FROM history later
LEFT JOIN history earlier
    ON earlier.customer_id = later.customer_id AND last_day(earlier.snapshot_date + 1) = later.snapshot_date
WHERE later.snapshot_date >= DATE '2025-02-28'
GROUP BY 1, 2, 3
"""

SEGMENT_FORECAST = f"""
WITH RECURSIVE moves AS MATERIALIZED ({SEGMENT_MIGRATION}),
segments AS (SELECT unnest(['Champions', 'Loyaux', 'Potentiels', 'A risque', 'Inactifs']) AS segment),
counts AS (
    SELECT from_segment, to_segment, sum(customers) AS customers
    FROM (SELECT from_segment, to_segment, customers FROM moves UNION ALL SELECT segment, segment, 0 FROM segments)
    GROUP BY 1, 2
),
rates AS (
    SELECT from_segment, to_segment,
           coalesce(customers / nullif(sum(customers) OVER (PARTITION BY from_segment), 0), 1) AS rate
    FROM counts
),
sizes(months_ahead, segment, expected_customers) AS (
    SELECT 0, segment, (SELECT coalesce(sum(customers), 0)::DOUBLE FROM moves
                        WHERE to_segment = segment AND snapshot_date = DATE '2025-12-31')
    FROM segments
    UNION ALL
    SELECT months_ahead + 1, to_segment, sum(expected_customers * rate)
    FROM sizes JOIN rates ON from_segment = segment
    WHERE months_ahead < 12
    GROUP BY 1, 2
)
SELECT * FROM sizes
"""

WIN_BACK_AUDIENCE = f"""
SELECT customer_id, last_name, first_name, email, phone, earlier.segment AS previous_segment,
       later.segment, later.recency, later.monetary
FROM shop_customers
JOIN {sql.history("2024-12-31")} earlier USING (customer_id)
JOIN {sql.history("2025-12-31")} later USING (customer_id)
WHERE earlier.segment IN ('Champions', 'Loyaux') AND later.segment NOT IN ('Champions', 'Loyaux')
"""

_SEGMENT_LINES = f"""(
    SELECT segment, customer_id, product_id, quantity, {sql.LINE_AMOUNT} AS amount
    FROM shop_order_lines JOIN {sql.VALID_ORDERS_TABLE} USING (order_id) JOIN {sql.YEAR_END_SCORES} USING (customer_id)
)"""

SEGMENT_TOP_PRODUCTS = f"""
SELECT segment, row_number() OVER (PARTITION BY segment ORDER BY sum(amount) DESC, product_id) AS position,
       product_id, product_name, sum(amount) AS revenue, sum(quantity) AS units_sold,
       count(DISTINCT customer_id) AS buyers
FROM {_SEGMENT_LINES} JOIN shop_products USING (product_id)
GROUP BY segment, product_id, product_name
QUALIFY position <= 10
"""

SEGMENT_REVENUE_BY_GRADE = f"""
SELECT segment, if(eco_grade IN ('a', 'b', 'c', 'd', 'e'), eco_grade, 'ungraded') AS grade,
       sum(quantity) AS units_sold, sum(amount) AS revenue, count(DISTINCT customer_id) AS buyers,
       sum(amount) / nullif(sum(sum(amount)) OVER (PARTITION BY segment), 0) AS revenue_share
FROM {_SEGMENT_LINES} JOIN ({PRODUCT_ENRICHMENT}) USING (product_id)
GROUP BY 1, 2
"""

FREQUENT_PRODUCT_SETS = f"""
WITH RECURSIVE contents AS (
    SELECT DISTINCT order_id, product_id FROM shop_order_lines JOIN {sql.VALID_ORDERS_TABLE} USING (order_id)
),
needed AS (SELECT greatest(10, (count(DISTINCT order_id) + 499) // 500) FROM contents),
held(order_id, items) AS (
    SELECT order_id, [product_id] FROM contents QUALIFY count(*) OVER (PARTITION BY product_id) >= (FROM needed)
    UNION ALL
    SELECT order_id, list_append(items, product_id) FROM held JOIN contents USING (order_id)
    WHERE product_id > items[-1]
    QUALIFY count(*) OVER (PARTITION BY items, product_id) >= (FROM needed)
)
SELECT array_to_string(items, ',') AS product_ids, len(items) AS set_size, count(*) AS baskets,
       count(*) / (SELECT count(DISTINCT order_id) FROM contents) AS support
FROM held WHERE len(items) > 1 GROUP BY items
"""

DUPLICATE_ACCOUNT_GROUPS = rf"""
WITH RECURSIVE contacts AS (
    SELECT customer_id, 'mail' AS kind, regexp_replace(lower(trim(email, ' ')), '\+[^@]*@', '@', 'g') AS contact
    FROM shop_customers WHERE contact <> ''
    UNION ALL
    SELECT customer_id, 'phone', regexp_replace(phone, '[^0-9]', '', 'g') AS contact
    FROM shop_customers WHERE trim(contact, '0') <> ''
),
spokes AS (SELECT customer_id, min(customer_id) OVER (PARTITION BY kind, contact) AS hub FROM contacts),
links AS (SELECT customer_id, hub AS neighbour FROM spokes UNION SELECT hub, customer_id FROM spokes),
reached(origin, customer_id) AS (
    SELECT customer_id, customer_id FROM shop_customers
    WHERE customer_id NOT IN (SELECT customer_id FROM links WHERE neighbour < customer_id)
    UNION
    SELECT origin, neighbour FROM reached JOIN links USING (customer_id)
)
SELECT customer_id, group_id, count(*) OVER person AS accounts,
       coalesce(sum(frequency) OVER person, 0) AS group_frequency,
       coalesce(sum(monetary) OVER person, 0) AS group_monetary
FROM (SELECT customer_id, min(origin) AS group_id FROM reached GROUP BY 1)
LEFT JOIN {sql.measures("2025-12-31")} USING (customer_id)
WINDOW person AS (PARTITION BY group_id)
"""

_PERSON_MEASURES = f"""(
    SELECT group_id AS customer_id, count(*) AS buying_accounts, min(recency) AS recency,
           sum(frequency) AS frequency, sum(monetary) AS monetary
    FROM ({DUPLICATE_ACCOUNT_GROUPS}) JOIN {sql.measures("2025-12-31")} USING (customer_id)
    GROUP BY group_id
)"""

RFM_SCORES_BY_PERSON = f"""
SELECT customer_id AS group_id, buying_accounts, {sql.SCORE_COLUMNS} FROM {sql.interpolated_scores(_PERSON_MEASURES, "NULL")}
"""

COHORT_RETENTION = f"""
WITH placed AS (
    SELECT *, date_trunc('month', min(order_date) OVER (PARTITION BY customer_id))::DATE AS cohort_month
    FROM {sql.VALID_ORDERS_TABLE}
)
SELECT *, sum(revenue) OVER (PARTITION BY cohort_month ORDER BY months_since) AS cumulative_revenue
FROM (
    SELECT cohort_month, date_diff('month', cohort_month, order_date) AS months_since, cohort_buyers,
           count(DISTINCT customer_id) AS active_buyers, active_buyers / cohort_buyers AS retention,
           count(*) AS order_count, sum(total_amount) AS revenue
    FROM placed
    JOIN (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_buyers FROM placed GROUP BY 1) USING (cohort_month)
    GROUP BY 1, 2, 3
)
"""

DAILY_SALES_INDICATORS = f"""
WITH days AS (
    SELECT min(order_date) + unnest(range(max(order_date) - min(order_date) + 1))::INTEGER AS sales_date
    FROM shop_orders
), sold AS (
    SELECT *, min(order_date) OVER (PARTITION BY customer_id) AS first_day FROM {sql.VALID_ORDERS_TABLE}
)
SELECT sales_date, count(*) FILTER (order_date = sales_date) AS order_count,
       coalesce(sum(total_amount) FILTER (order_date = sales_date), 0) AS revenue,
       (SELECT count(*) FROM shop_orders WHERE order_date = sales_date AND status = 'cancelled') AS cancelled_orders,
       (sign(revenue) * ((abs(revenue * 200)::BIGINT + order_count) // nullif(2 * order_count, 0)))::BIGINT * 0.01
           AS avg_basket,
       count(DISTINCT customer_id) FILTER (first_day = sales_date) AS new_buyers,
       coalesce(sum(total_amount) FILTER (order_date > sales_date - 30), 0) AS revenue_30d,
       count(DISTINCT customer_id) FILTER (order_date > sales_date - 30) AS buyers_30d,
       count(DISTINCT customer_id) AS buyers_365d
FROM days LEFT JOIN sold ON order_date BETWEEN sales_date - 364 AND sales_date
GROUP BY sales_date
"""

TIME_TO_NEXT_ORDER = f"""
WITH waits AS (
    SELECT if(row_number() OVER in_time = 1, 'first', 'repeat') AS stage, lead(order_date) OVER in_time AS next_day,
           order_date
    FROM (SELECT DISTINCT customer_id, order_date FROM {sql.VALID_ORDERS_TABLE} WHERE order_date <= DATE '2025-12-31')
    WINDOW in_time AS (PARTITION BY customer_id ORDER BY order_date)
), lengths AS (
    SELECT stage, coalesce(next_day, DATE '2025-12-31') - order_date AS wait_days,
           count(next_day) AS returned, count(*) - returned AS still_open
    FROM waits GROUP BY 1, 2
)
SELECT *, product(1 - returned / waiting) OVER (PARTITION BY stage ORDER BY wait_days) AS share_not_back
FROM (SELECT *, sum(returned + still_open) OVER (PARTITION BY stage ORDER BY wait_days DESC) AS waiting FROM lengths)
"""
